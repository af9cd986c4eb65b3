SELECT * REPLACE (translate(Vintages, '[]', '') AS Vintages) FROM staged_wines
