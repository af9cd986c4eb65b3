WITH published_cards AS (
    SELECT wineid, abv, avg_rating,
           {'wine_url': nullif(wine_url, ''), 'winename': winename, 'regionname': regionname,
            'acidity': acidity, 'type': type, 'country': country} AS card
    FROM shown LEFT JOIN (FROM region_names WHERE regionname <> '') USING (regionid)
    WHERE '' NOT IN (winename, type, elaborate, body, acidity, country)
), matches AS (
    FROM published_cards WHERE to_json(card) IN (
        SELECT to_json(struct_pack(wine_url, winename, regionname, acidity, type, country))
        FROM card_picks WHERE kind = 'select')
), measures AS (
    SELECT card, count(*) AS wine_count, avg(abv) AS avg_abv, avg(avg_rating) AS avg_rating FROM matches GROUP BY card
), foods AS (SELECT DISTINCT card, pairing, harmonize_url FROM matches JOIN wine_pairings USING (wineid))
SELECT unnest(measures.card), wine_count, avg_abv, avg_rating, pairing, nullif(harmonize_url, '') AS harmonize_url
FROM measures JOIN foods ON to_json(measures.card) = to_json(foods.card)
