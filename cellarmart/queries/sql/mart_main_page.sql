WITH compared AS (
    SELECT s.*, wineid, winename, avg_rating, w.country AS its_country, w.type AS its_type, w.pairing AS its_pairing,
           coalesce(s.country = w.country, true) AS country_fits, coalesce(s.type = w.type, true) AS type_fits,
           coalesce(s.pairing = w.pairing, true) AS pairing_fits
    FROM (SELECT DISTINCT country, type, pairing FROM facet_requests) s,
         (FROM shown JOIN wine_pairings USING (wineid)
          WHERE '' NOT IN (winename, type, elaborate, body, acidity, country, pairing)) w
), ranked AS (
    SELECT *, dense_rank() OVER (PARTITION BY country, type, pairing ORDER BY avg_rating DESC, wineid) AS position
    FROM compared WHERE country_fits AND type_fits AND pairing_fits
), entries(country, type, pairing, sheet, entry) AS (
    SELECT country, type, pairing, 'map', its_country FROM ranked WHERE position = 1
    UNION SELECT country, type, pairing, 'foods', its_pairing FROM ranked WHERE position = 1
    UNION SELECT country, type, pairing, 'country_menu', its_country FROM compared WHERE type_fits AND pairing_fits
    UNION SELECT country, type, pairing, 'type_menu', its_type FROM compared WHERE country_fits AND pairing_fits
    UNION SELECT country, type, pairing, 'pairing_menu', its_pairing FROM compared WHERE country_fits AND type_fits
)
SELECT country, type, pairing, 'top' AS sheet, position, winename AS entry, wineid, avg_rating
FROM ranked WHERE position <= 5
UNION SELECT country, type, pairing, sheet,
       row_number() OVER (PARTITION BY country, type, pairing, sheet ORDER BY entry), entry, NULL, NULL
FROM entries
