SELECT * FROM ratings ORDER BY ratingid LIMIT 2000
