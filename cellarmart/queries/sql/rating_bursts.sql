WITH dated AS (
    SELECT wineid, date::DATE AS rating_day, userid, rating FROM ratings
    WHERE wineid IS NOT NULL AND rating IS NOT NULL AND date IS NOT NULL
), busy AS (
    SELECT wineid, rating_day, count(*) AS rating_count, count(DISTINCT userid) AS rater_count,
           avg(rating) AS day_rating
    FROM dated GROUP BY ALL HAVING rating_count >= 10
)
SELECT b.wineid, b.rating_day, rating_count, count(p.rating) AS prior_count, rater_count, day_rating,
       avg(p.rating) AS prior_rating
FROM busy b LEFT JOIN dated p ON p.wineid = b.wineid AND p.rating_day BETWEEN b.rating_day - 30 AND b.rating_day - 1
GROUP BY ALL HAVING 6 * rating_count >= prior_count
