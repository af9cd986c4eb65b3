WITH traits AS (
    SELECT wineid, unnest(['country', 'type']) AS facet, unnest([country, type]) AS trait FROM wines
    UNION ALL SELECT wineid, 'pairing', pairing FROM wine_pairings
), favourites AS (
    SELECT userid AS fan, facet, trait FROM likes JOIN traits USING (wineid) WHERE trait IS NOT NULL
    GROUP BY userid, facet, trait QUALIFY row_number() OVER (PARTITION BY userid, facet ORDER BY count(*) DESC, trait) = 1
)
SELECT userid, count(*) AS rating_count, count(DISTINCT wineid) AS wine_count, avg(rating) AS mean_rating,
       (SELECT trait FROM favourites WHERE fan = userid AND facet = 'country') AS top_country,
       (SELECT trait FROM favourites WHERE fan = userid AND facet = 'type') AS top_type,
       (SELECT trait FROM favourites WHERE fan = userid AND facet = 'pairing') AS top_pairing
FROM ratings SEMI JOIN wines USING (wineid) WHERE userid IS NOT NULL AND rating IS NOT NULL GROUP BY userid
