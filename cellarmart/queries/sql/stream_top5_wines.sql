SELECT country, type, row_number() OVER (PARTITION BY country, type ORDER BY avg_rating DESC, wineid) AS position,
       wineid, avg_rating, rating_count
FROM shown QUALIFY position <= 5
