WITH lengths(table_name, arrivalid, column_name, actual_length, max_length) AS (
    SELECT 'incoming_wineries', arrivalid, unnest(['wineryname', 'website']),
           length(unnest([wineryname, website])), unnest([255, 90])::BIGINT FROM submitted_wineries
    UNION ALL SELECT 'incoming_wines', arrivalid,
           unnest(['winename', 'type', 'elaborate', 'body', 'acidity', 'code', 'country', 'regionname', 'url']),
           length(unnest([winename, type, elaborate, body, acidity, code, country, regionname, url])),
           unnest([69, 12, 33, 17, 6, 2, 14, 68, 31]) FROM submitted_wines
    UNION ALL SELECT 'incoming_ratings', arrivalid, 'vintage', length(vintage), 255 FROM submitted_ratings
)
SELECT * FROM lengths WHERE actual_length > max_length
