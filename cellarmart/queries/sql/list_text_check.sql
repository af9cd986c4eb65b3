WITH texts(table_name, row_key, column_name, list_text) AS (
    SELECT 'wines', wineid, unnest(['grapes', 'harmonize', 'vintages']), unnest([grapes, harmonize, vintages])
    FROM wines
    UNION ALL SELECT 'incoming_wines', arrivalid, unnest(['grapes', 'harmonize', 'vintages']),
                     unnest([grapes, harmonize, vintages]) FROM submitted_wines
)
SELECT table_name, row_key, column_name, if(list_text IS NULL, 'null', 'malformed') AS problem, list_text
FROM texts ANTI JOIN lists USING (list_text)
