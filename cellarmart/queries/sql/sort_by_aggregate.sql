WITH measured AS (
    SELECT wine_url, winename, regionname, acidity, type, country, count(*) AS wine_count, avg(abv) AS avg_abv,
           avg(avg_rating) AS avg_rating, max(max(avg_rating)) OVER (PARTITION BY winename) AS name_rating
    FROM cards WHERE country = 'Valdorenne' GROUP BY wine_url, winename, regionname, acidity, type, country
)
SELECT row_number() OVER (ORDER BY round(avg_rating, 10) DESC, name_rating DESC, wine_url NULLS FIRST, winename,
                          regionname NULLS FIRST, acidity, type, country) AS position, *
FROM measured
