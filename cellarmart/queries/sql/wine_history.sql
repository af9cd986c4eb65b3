WITH versions AS (
    SELECT *, (winename, type, elaborate, grapes, abv, body, acidity, vintages, harmonize, wineryid, code,
               country, regionid, regionname, url) AS content
    FROM (SELECT * FROM wines UNION ALL BY NAME SELECT * FROM submitted_wines) WHERE wineid IS NOT NULL
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY wineid ORDER BY arrivalid NULLS FIRST)
)
SELECT wineid, row_number() OVER later AS version, received_at AS valid_from,
       lead(received_at) OVER later AS valid_to, valid_to IS NULL AS is_current,
       winename, abv, harmonize, wineryid, url
FROM versions WINDOW later AS (PARTITION BY wineid ORDER BY arrivalid NULLS FIRST)
