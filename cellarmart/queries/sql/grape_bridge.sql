SELECT wineid, grapeid, grape, position, count(*) OVER (PARTITION BY wineid) AS grape_count
FROM wine_grapes JOIN (
    SELECT grape, 1000000 + row_number() OVER (ORDER BY min([wineid, position])) AS grapeid
    FROM wine_grapes GROUP BY grape
) USING (grape)
