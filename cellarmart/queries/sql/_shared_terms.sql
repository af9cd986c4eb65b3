-- Terms that several statements use.
WITH scores AS (
    SELECT wineid, count(rating) AS rating_count, sum(rating) AS rating_sum,
           round(avg(rating)::DECIMAL(24, 14), 2)::DOUBLE AS avg_rating
    FROM ratings GROUP BY wineid
), submitted_wineries AS (SELECT DISTINCT * FROM incoming_wineries
), submitted_wines AS (SELECT DISTINCT * FROM incoming_wines
), submitted_ratings AS (SELECT DISTINCT * FROM incoming_ratings
), page_states AS (
    SELECT *, CASE
        WHEN payload IS NULL OR regexp_full_match(payload, '\s*') THEN 'empty'
        WHEN NOT json_valid(payload) THEN 'malformed'
        WHEN json_type(payload) <> 'ARRAY' THEN 'not_records'
        WHEN len(list_filter(json_type(payload, '$[*]'), lambda kind: kind <> 'OBJECT')) > 0 THEN 'not_records'
        ELSE 'ok' END AS status
    FROM extract_pages
), page_records AS (
    SELECT pageid, endpoint, generate_subscripts(records, 1)::BIGINT AS position, unnest(records) AS record
    FROM (SELECT *, CASE WHEN status = 'ok' THEN json_extract(payload, '$[*]') END AS records FROM page_states)
), list_texts AS (
    SELECT unnest([grapes, harmonize, vintages]) AS list_text FROM wines
    UNION SELECT unnest([grapes, harmonize, vintages]) FROM incoming_wines
), lists AS (
    SELECT list_text, list_transform(
        regexp_extract_all(list_text, '[0-9]+|''[^'']*''|"[^"]*"'),
        lambda item: if(item[1] IN ('''', '"'), item[2:-2], item)) AS items
    FROM list_texts
    WHERE regexp_full_match(
        list_text, ' *\[ *(([0-9]+|''[^'']*''|"[^"]*") *(, *([0-9]+|''[^'']*''|"[^"]*") *)*)?\] *')
), list_items AS (
    SELECT list_text, generate_subscripts(items, 1)::BIGINT AS position, unnest(items) AS item FROM lists
    UNION ALL SELECT list_text, 0, NULL FROM lists WHERE len(items) = 0
), food_items AS (
    SELECT wineid, regionid, wineryid, position, item FROM wines JOIN list_items ON list_text = harmonize
), food_keys AS (
    SELECT 1000000 + row_number() OVER (ORDER BY min([wineid, position])) AS harmonizeid, item
    FROM food_items GROUP BY item
), links AS (
    SELECT food_items.*, harmonizeid, url AS harmonize_url
    FROM food_items JOIN food_keys USING (item) JOIN pairing_pictures ON snacks = item
), wine_pairings AS (SELECT DISTINCT wineid, item AS pairing, harmonize_url FROM links
), wine_grapes AS (
    SELECT wineid, item AS grape, min(position) AS position
    FROM wines JOIN list_items ON list_text = grapes WHERE item IS NOT NULL GROUP BY ALL
), staged_wines AS (
    SELECT abv AS ABV, acidity AS Acidity, body AS Body, country AS Country, elaborate AS Elaborate,
           type AS Type, url AS wine_url, vintages AS Vintages, wineid AS WineID, winename AS WineName,
           avg_rating AS Avg_Rating
    FROM wines JOIN scores USING (wineid)
), staged_wine_files AS (
    SELECT ABV, nullif(COLUMNS('Acidity|Body|Country|Elaborate|Type|wine_url|Vintages'), '') AS '\0',
           WineID, nullif(WineName, '') AS WineName, Avg_Rating
    FROM staged_wines
), shown AS (
    SELECT wines.* EXCLUDE (regionname, url), url AS wine_url, avg_rating, rating_count
    FROM wines JOIN scores USING (wineid)
    WHERE wineid IN (SELECT wineid FROM wine_pairings) AND avg_rating + abv IS NOT NULL
      AND wineryid IS NOT NULL AND regionid IS NOT NULL
      AND winename || type || elaborate || body || acidity || country IS NOT NULL
), region_names AS (SELECT DISTINCT regionid, regionname FROM wines WHERE regionname IS NOT NULL
), cards AS (SELECT * FROM shown LEFT JOIN region_names USING (regionid)
), selections AS (
    SELECT pickid, c.* FROM card_picks p JOIN cards c
      ON p.winename = c.winename AND p.acidity = c.acidity AND p.type = c.type AND p.country = c.country
     AND p.wine_url IS NOT DISTINCT FROM c.wine_url AND p.regionname IS NOT DISTINCT FROM c.regionname
    WHERE kind = 'select'
), setting_wines AS (
    SELECT country, type, pairing, wineid FROM wines JOIN wine_pairings USING (wineid)
    WHERE country IS NOT NULL AND type IS NOT NULL GROUP BY wineid, CUBE (country, type, pairing)
), setting_ranks AS (
    SELECT s.country, s.type, pairing,
           row_number() OVER (PARTITION BY s.country, s.type, pairing ORDER BY avg_rating DESC, wineid) AS position,
           wineid, winename, avg_rating
    FROM setting_wines s JOIN shown USING (wineid)
), request_winners AS (
    SELECT requestid, r.pairing AS asked_pairing, wineid FROM facet_requests r JOIN setting_ranks s
      ON r.country IS NOT DISTINCT FROM s.country AND r.type IS NOT DISTINCT FROM s.type
     AND r.pairing IS NOT DISTINCT FROM s.pairing
    WHERE position = 1
), likes AS (
    SELECT DISTINCT userid, wineid FROM ratings WHERE rating >= 4 AND userid IS NOT NULL AND wineid IS NOT NULL
), checked_wineries AS (
    SELECT *, CASE WHEN wineryid IS NULL THEN 'null_key'
                   WHEN length(wineryname) > 255 OR length(website) > 90 THEN 'too_long' END AS problem
    FROM submitted_wineries
), sized_wines AS (
    SELECT *, CASE WHEN wineid IS NULL THEN 'null_key'
        WHEN length(winename) > 69 OR length(type) > 12 OR length(elaborate) > 33 OR length(body) > 17
          OR length(acidity) > 6 OR length(code) > 2 OR length(country) > 14 OR length(regionname) > 68
          OR length(url) > 31 THEN 'too_long' END AS problem
    FROM submitted_wines
), checked_ratings AS (
    SELECT *, CASE WHEN ratingid IS NULL THEN 'null_key' WHEN length(vintage) > 255 THEN 'too_long'
        WHEN wineid IS NOT NULL AND wineid NOT IN (SELECT wineid FROM wines) THEN 'unknown_wine' END AS problem
    FROM submitted_ratings
), winery_outcomes AS (
    SELECT arrivalid, wineryid AS row_key, CASE WHEN problem IS NOT NULL THEN problem
        WHEN wineryid IN (SELECT wineryid FROM wineries)
          OR row_number() OVER (PARTITION BY wineryid, problem ORDER BY arrivalid) > 1 THEN 'duplicate_key'
        ELSE 'appended' END AS outcome
    FROM checked_wineries
), wine_outcomes AS (
    SELECT arrivalid, wineid AS row_key, CASE WHEN problem IS NOT NULL THEN problem
        WHEN orphaned THEN 'unknown_winery'
        WHEN wineid IN (SELECT wineid FROM wines)
          OR row_number() OVER (PARTITION BY wineid, problem, orphaned ORDER BY arrivalid) > 1 THEN 'duplicate_key'
        ELSE 'appended' END AS outcome
    FROM (SELECT *, wineryid IS NOT NULL AND wineryid NOT IN (
              SELECT wineryid FROM wineries UNION SELECT row_key FROM winery_outcomes WHERE outcome = 'appended'
          ) AS orphaned FROM sized_wines)
)
