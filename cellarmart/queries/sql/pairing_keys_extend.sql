WITH all_keys AS (
    SELECT harmonizeid, item, false AS is_new FROM food_keys WHERE item IS NOT NULL
    UNION ALL
    SELECT 1000000 + (SELECT count(*) FROM food_keys) + row_number() OVER (ORDER BY min([arrivalid, position])),
           item, true
    FROM incoming_wines JOIN list_items ON list_text = harmonize ANTI JOIN food_keys USING (item)
    WHERE item IS NOT NULL GROUP BY item
)
SELECT harmonizeid, item AS pairing, is_new, item IN (SELECT snacks FROM pairing_pictures) AS pictured FROM all_keys
