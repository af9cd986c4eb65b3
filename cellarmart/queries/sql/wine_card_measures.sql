SELECT wine_url, winename, regionname, acidity, type, country, count(*) AS wine_count, avg(abv) AS avg_abv,
       avg(avg_rating) AS avg_rating, max(avg_rating) AS max_rating
FROM cards GROUP BY ALL
