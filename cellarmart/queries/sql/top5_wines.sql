WITH taken AS (
    SELECT wineid, winename, avg_rating FROM shown JOIN wine_pairings USING (wineid)
    WHERE country = 'Valdorenne' AND pairing = 'Roast Goose' ORDER BY avg_rating DESC, wineid LIMIT 5
), measured AS (
    SELECT wine_url, winename, regionname, acidity, type, country, avg(abv) AS avg_abv, avg(avg_rating) AS avg_rating
    FROM cards SEMI JOIN taken USING (wineid) GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY round(avg_rating, 10) DESC, name_rating DESC, wine_url NULLS FIRST, winename,
                          regionname NULLS FIRST, acidity, type, country) AS position, measured.*
FROM measured JOIN (SELECT winename, max(avg_rating) AS name_rating FROM taken GROUP BY winename) USING (winename)
