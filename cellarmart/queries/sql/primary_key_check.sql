WITH all_keys(table_name, row_key, is_stored) AS (
    SELECT 'wineries', wineryid, true FROM wineries UNION ALL SELECT 'wineries', wineryid, false FROM submitted_wineries
    UNION ALL SELECT 'wines', wineid, true FROM wines UNION ALL SELECT 'wines', wineid, false FROM submitted_wines
    UNION ALL SELECT 'ratings', ratingid, true FROM ratings
    UNION ALL SELECT 'ratings', ratingid, false FROM submitted_ratings
)
SELECT table_name, row_key, if(row_key IS NULL, 'null_key', 'duplicate_key') AS problem,
       count(*) FILTER (is_stored) AS stored_rows, count(*) FILTER (NOT is_stored) AS incoming_rows
FROM all_keys GROUP BY table_name, row_key HAVING row_key IS NULL OR count(*) > 1
