SELECT country, wineid, count(*) AS approx_ratings,
       (sum(count(*)) OVER (PARTITION BY country))::BIGINT AS country_ratings
FROM ratings JOIN wines USING (wineid) WHERE country IS NOT NULL
GROUP BY country, wineid QUALIFY approx_ratings * 1000 >= country_ratings
