WITH compared AS (
    SELECT s.*, w.country AS its_country, w.type AS its_type, w.pairing AS its_pairing,
           coalesce(s.country = w.country, true) AS country_fits, coalesce(s.type = w.type, true) AS type_fits,
           coalesce(s.pairing = w.pairing, true) AS pairing_fits
    FROM (SELECT DISTINCT country, type, pairing FROM facet_requests) s,
         (SELECT DISTINCT country, type, pairing FROM shown JOIN wine_pairings USING (wineid)) w
)
SELECT country, type, pairing, 'country' AS facet, its_country AS facet_value
FROM compared WHERE type_fits AND pairing_fits
UNION SELECT country, type, pairing, 'type', its_type FROM compared WHERE country_fits AND pairing_fits
UNION SELECT country, type, pairing, 'pairing', its_pairing FROM compared WHERE country_fits AND type_fits
