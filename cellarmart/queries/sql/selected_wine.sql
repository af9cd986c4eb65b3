SELECT pickid, wine_url, winename, regionname, acidity, type, country,
       count(*) AS wine_count, avg(abv) AS avg_abv, avg(avg_rating) AS avg_rating
FROM selections GROUP BY ALL
