SELECT s.country, s.type, pairing, count(*) AS wine_count, count(DISTINCT wineryid) AS winery_count,
       avg(abv) AS avg_abv, avg(avg_rating) AS avg_rating, max(avg_rating) AS max_rating
FROM setting_wines s JOIN shown USING (wineid) GROUP BY ALL
