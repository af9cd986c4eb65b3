WITH current_wines AS (
    SELECT * FROM (SELECT * FROM wines UNION ALL BY NAME SELECT * FROM incoming_wines) WHERE wineid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY wineid ORDER BY arrivalid DESC NULLS LAST) = 1
), both_bridges AS (
    SELECT wineid, regionid, wineryid, item, true AS is_old FROM links
    UNION ALL SELECT wineid, regionid, wineryid, item, false
    FROM current_wines JOIN list_items ON list_text = harmonize JOIN pairing_pictures ON snacks = item
)
SELECT wineid, regionid, wineryid, item AS pairing,
       count(*) FILTER (is_old) AS rows_before, count(*) FILTER (NOT is_old) AS rows_after
FROM both_bridges WHERE regionid IS NOT NULL AND wineryid IS NOT NULL
GROUP BY ALL HAVING rows_before <> rows_after
