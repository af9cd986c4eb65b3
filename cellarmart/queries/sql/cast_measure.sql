SELECT wineid, rating_sum, rating_sum / rating_count AS mean_rating FROM scores
WHERE wineid IS NOT NULL AND rating_count > 0
