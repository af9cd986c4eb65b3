SELECT CASE grouping(country, regionid) WHEN 0 THEN 'region' WHEN 1 THEN 'country' ELSE 'all' END AS level,
       country, regionid, count(*) AS wine_count, count(DISTINCT wineryid) AS winery_count,
       coalesce(sum(rating_count), 0)::BIGINT AS rating_count, sum(rating_sum) / sum(rating_count) AS mean_rating,
       avg(avg_rating) AS mean_score
FROM wines LEFT JOIN scores USING (wineid) GROUP BY ROLLUP (country, regionid) HAVING count(*) > 0
