WITH typed AS (
    SELECT *, try_cast((record -> 'wineid')::VARCHAR AS BIGINT) AS wineid,
           try_cast((record -> 'regionid')::VARCHAR AS BIGINT) AS regionid,
           try_cast((record -> 'wineryid')::VARCHAR AS BIGINT) AS wineryid,
           CASE endpoint WHEN 'harmonizer' THEN record ->> 'snacks'
                         WHEN 'wineries' THEN wineryid::VARCHAR ELSE wineid::VARCHAR END AS record_key
    FROM page_records
), latest AS (
    SELECT * FROM typed WHERE record_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY endpoint, record_key ORDER BY pageid DESC, position DESC) = 1
), foods AS (
    SELECT wineid, regionid, wineryid, list_transform(
        regexp_extract_all(record ->> 'harmonize', '[0-9]+|''[^'']*''|"[^"]*"'),
        lambda item: if(item[1] IN ('''', '"'), item[2:-2], item)) AS items
    FROM latest WHERE endpoint = 'wine' AND regexp_full_match(record ->> 'harmonize',
        ' *\[ *(([0-9]+|''[^'']*''|"[^"]*") *(, *([0-9]+|''[^'']*''|"[^"]*") *)*)?\] *')
), mentions AS (
    SELECT * EXCLUDE (items), generate_subscripts(items, 1) AS place, unnest(items) AS label FROM foods
    UNION ALL SELECT * EXCLUDE (items), 0, NULL FROM foods WHERE len(items) = 0
), pictured AS (
    SELECT * FROM (
        SELECT label, 1000000 + row_number() OVER (ORDER BY min([wineid, place])) AS harmonizeid
        FROM mentions GROUP BY label)
    WHERE label IN (SELECT record_key FROM latest WHERE endpoint = 'harmonizer')
)
SELECT 'wines' AS table_name, wineid, NULL::BIGINT AS regionid, NULL::BIGINT AS wineryid,
       NULL::BIGINT AS harmonizeid, w.record ->> 'winename' AS name,
       try_cast((r.record -> 'avg_rating')::VARCHAR AS DOUBLE) AS avg_rating
FROM latest w JOIN latest r USING (wineid) WHERE w.endpoint = 'wine' AND r.endpoint = 'ratings'
UNION ALL SELECT 'wineries', NULL, NULL, wineryid, NULL, record ->> 'wineryname', NULL
FROM latest WHERE endpoint = 'wineries'
UNION ALL SELECT DISTINCT 'regions', NULL, regionid, NULL, NULL, record ->> 'regionname', NULL
FROM latest WHERE endpoint = 'wine'
UNION ALL SELECT 'harmonize', NULL, NULL, NULL, harmonizeid, label, NULL FROM pictured
UNION ALL SELECT 'joined', wineid, regionid, wineryid, harmonizeid, NULL, NULL FROM mentions JOIN pictured USING (label)
