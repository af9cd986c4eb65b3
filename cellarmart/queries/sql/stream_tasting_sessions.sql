WITH marked AS (
    SELECT *, date <= lag(date) OVER (PARTITION BY userid ORDER BY date) + INTERVAL 30 MINUTES AS continues
    FROM submitted_ratings WHERE userid IS NOT NULL AND wineid IS NOT NULL AND rating IS NOT NULL AND date IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY userid ORDER BY date) AS tasting FROM marked
)
SELECT userid, min(date) AS first_date, max(date) AS last_date, count(*) AS rating_count,
       count(DISTINCT wineid) AS wine_count, first(wineid ORDER BY rating DESC, wineid) AS best_wineid,
       max(rating) AS best_rating
FROM numbered GROUP BY userid, tasting
