WITH to_wineries(table_name, row_key, missing_key) AS (
    SELECT 'wines', wineid, wineryid FROM wines UNION SELECT 'incoming_wines', arrivalid, wineryid FROM incoming_wines
), to_wines(table_name, row_key, missing_key) AS (
    SELECT 'ratings', ratingid, wineid FROM ratings
    UNION SELECT 'incoming_ratings', arrivalid, wineid FROM incoming_ratings
)
SELECT *, EXISTS (SELECT 1 FROM incoming_wineries WHERE wineryid = missing_key) AS pending
FROM to_wineries WHERE missing_key IS NOT NULL AND missing_key NOT IN (SELECT wineryid FROM wineries)
UNION ALL
SELECT *, EXISTS (SELECT 1 FROM incoming_wines WHERE wineid = missing_key)
FROM to_wines WHERE missing_key IS NOT NULL AND missing_key NOT IN (SELECT wineid FROM wines)
