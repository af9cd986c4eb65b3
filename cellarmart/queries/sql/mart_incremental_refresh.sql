WITH new_wineries AS (
    FROM (FROM wineries UNION ALL BY NAME FROM submitted_wineries)
    QUALIFY row_number() OVER (PARTITION BY wineryid ORDER BY arrivalid DESC NULLS LAST) = 1
), new_wines AS (
    FROM (FROM wines UNION ALL BY NAME FROM submitted_wines) WHERE wineid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY wineid ORDER BY arrivalid DESC NULLS LAST) = 1
), new_ratings AS (
    FROM (FROM ratings UNION ALL BY NAME FROM submitted_ratings) WHERE ratingid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ratingid ORDER BY arrivalid DESC NULLS LAST) = 1
), new_scores AS (
    SELECT wineid, round(avg(rating)::DECIMAL(24, 14), 2)::DOUBLE AS new_rating
    FROM new_ratings WHERE rating IS NOT NULL GROUP BY wineid
), new_pairings AS (
    SELECT wineid, count(DISTINCT item) AS pairing_count
    FROM new_wines JOIN list_items ON list_text = harmonize JOIN pairing_pictures ON snacks = item
    WHERE item <> '' GROUP BY wineid
), new_regions AS (
    SELECT regionid, count(DISTINCT nullif(regionname, '')) AS region_name_count FROM new_wines GROUP BY regionid
), afterwards AS (
    SELECT wineid, new_rating, winename, country, nullif(wineryname, '') AS wineryname, pairing_count, region_name_count
    FROM new_wines JOIN new_scores USING (wineid) JOIN new_pairings USING (wineid) JOIN new_regions USING (regionid)
    LEFT JOIN new_wineries USING (wineryid)
    WHERE '' NOT IN (winename, type, elaborate, body, acidity, country) AND abv IS NOT NULL AND wineryid IS NOT NULL
), beforehand AS (
    SELECT wineid, avg_rating AS old_rating FROM shown
    WHERE '' NOT IN (winename, type, elaborate, body, acidity, country)
)
FROM beforehand FULL JOIN afterwards USING (wineid)
