WITH ranges AS (
    SELECT wineryid, wineryname, count(wineid) AS wine_count, count(DISTINCT regionid) AS region_count,
           coalesce(sum(rating_count), 0)::BIGINT AS rating_count, avg(avg_rating) AS mean_score,
           first(wineid ORDER BY avg_rating DESC, wineid) FILTER (avg_rating IS NOT NULL) AS best_wineid,
           max(avg_rating) AS best_score
    FROM wineries LEFT JOIN wines USING (wineryid) LEFT JOIN scores USING (wineid) GROUP BY wineryid, wineryname
), audiences AS (
    SELECT wineryid, count(DISTINCT userid) AS raters FROM wines JOIN ratings USING (wineid)
    WHERE rating IS NOT NULL GROUP BY wineryid
)
SELECT wineryid, wineryname, wine_count, region_count, rating_count, coalesce(raters, 0) AS rater_count,
       mean_score, best_wineid, best_score
FROM ranges LEFT JOIN audiences USING (wineryid)
