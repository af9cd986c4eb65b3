WITH entries AS (
    SELECT endpoint, field, CASE json_type(record, '$."' || field || '"')
        WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS kind
    FROM (SELECT endpoint, record, unnest(json_keys(record)) AS field FROM page_records)
), fields AS (
    SELECT endpoint, field, count(*) AS present, count(*) - count(kind) AS null_count,
           CASE count(DISTINCT kind) WHEN 0 THEN 'null' WHEN 1 THEN min(kind) ELSE 'mixed' END AS json_type,
           regexp_replace(array_to_string(list_transform(regexp_extract_all(field, '\pL+|\PL+'),
               lambda word: upper(word[1]) || lower(word[2:])), ''), 'id$', 'ID') AS titled
    FROM entries GROUP BY endpoint, field
)
SELECT endpoint, field, CASE
           WHEN endpoint = 'wine' AND titled = 'Abv' THEN 'ABV'
           WHEN endpoint = 'wine' AND titled = 'Url' THEN 'wine_url'
           WHEN endpoint IN ('wine', 'wineries') THEN regexp_replace(titled, 'name$', 'Name')
           WHEN endpoint = 'ratings' THEN titled
           WHEN endpoint = 'harmonizer' AND field = 'snacks' THEN 'Harmonize'
           WHEN endpoint = 'harmonizer' AND field = 'url' THEN 'harmonize_url'
           ELSE field END AS column_name,
       json_type, present, records - present AS missing, null_count
FROM fields JOIN (SELECT endpoint, count(*) AS records FROM page_records GROUP BY endpoint) USING (endpoint)
