WITH latest AS (
    SELECT * EXCLUDE (arrivalid, received_at, problem) FROM sized_wines
    WHERE problem IS NULL AND (wineryid IS NULL OR wineryid IN (SELECT wineryid FROM wineries))
    QUALIFY row_number() OVER (PARTITION BY wineid ORDER BY arrivalid DESC) = 1
), changed AS (SELECT * FROM latest EXCEPT SELECT * FROM wines)
SELECT *, if(wineid IN (SELECT wineid FROM wines), 'updated', 'inserted') AS outcome FROM changed
UNION ALL SELECT *, 'unchanged' FROM wines WHERE wineid NOT IN (SELECT wineid FROM changed)
