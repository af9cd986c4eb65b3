SELECT wineid, round(rating_sum, 6) AS rating_sum, rank() OVER (ORDER BY round(rating_sum, 6) DESC) AS rating_rank
FROM scores WHERE wineid IS NOT NULL AND rating_count > 0
