WITH current_wines AS (
    SELECT * FROM (SELECT * FROM wines UNION ALL BY NAME SELECT * FROM incoming_wines) WHERE wineid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY wineid ORDER BY arrivalid DESC NULLS LAST) = 1
)
SELECT DISTINCT wineid, item AS pairing, country, type, arrivalid
FROM current_wines JOIN list_items ON list_text = harmonize JOIN pairing_pictures ON snacks = item
