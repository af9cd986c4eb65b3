SELECT date::DATE AS rating_day, country, count(*) FILTER (NOT late) AS rating_count,
       avg(rating) FILTER (NOT late) AS mean_rating, count(*) FILTER (late) AS late_count
FROM (SELECT *, received_at > date + INTERVAL 168 HOURS AS late FROM submitted_ratings) LEFT JOIN wines USING (wineid)
WHERE date IS NOT NULL AND rating IS NOT NULL GROUP BY ALL
