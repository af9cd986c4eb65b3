WITH met AS (SELECT wineid, pairing, grape FROM wine_pairings JOIN wine_grapes USING (wineid)
), cells AS (
    SELECT pairing, grape, count(*) AS wine_count, avg(avg_rating) AS mean_score
    FROM met LEFT JOIN scores USING (wineid) GROUP BY ALL
)
SELECT pairing, row_number() OVER (PARTITION BY pairing ORDER BY wine_count DESC, grape) AS position, grape,
       wine_count, wine_count * (SELECT count(DISTINCT wineid) FROM met) / (with_food * with_grape) AS lift, mean_score
FROM cells
JOIN (SELECT pairing, count(DISTINCT wineid) AS with_food FROM met GROUP BY pairing) USING (pairing)
JOIN (SELECT grape, count(DISTINCT wineid) AS with_grape FROM met GROUP BY grape) USING (grape)
QUALIFY position <= 5
