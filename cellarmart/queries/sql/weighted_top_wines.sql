WITH weighted AS (
    SELECT country, type, wineid, rating_count, rating_sum / rating_count AS mean_rating,
           (rating_sum + 10 * (SELECT avg(rating) FROM ratings)) / (rating_count + 10) AS weighted_rating
    FROM wines JOIN scores USING (wineid) WHERE rating_count > 0 AND country IS NOT NULL AND type IS NOT NULL
)
SELECT country, type,
       row_number() OVER (PARTITION BY country, type ORDER BY round(weighted_rating, 9) DESC, wineid) AS position,
       * EXCLUDE (country, type)
FROM weighted QUALIFY position <= 5
