SELECT pageid, position,
       if(json_type(record, 'abv') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), record ->> 'abv', NULL)::DOUBLE AS ABV,
       record ->> 'acidity' AS Acidity, record ->> 'body' AS Body, record ->> 'code' AS Code,
       record ->> 'country' AS Country, record ->> 'elaborate' AS Elaborate, record ->> 'grapes' AS Grapes,
       record ->> 'harmonize' AS Harmonize, try_cast((record -> 'regionid')::VARCHAR AS BIGINT) AS RegionID,
       record ->> 'regionname' AS RegionName, record ->> 'type' AS Type, record ->> 'url' AS wine_url,
       record ->> 'vintages' AS Vintages, try_cast((record -> 'wineid')::VARCHAR AS BIGINT) AS WineID,
       record ->> 'winename' AS WineName, try_cast((record -> 'wineryid')::VARCHAR AS BIGINT) AS WineryID
FROM page_records WHERE endpoint = 'wine'
