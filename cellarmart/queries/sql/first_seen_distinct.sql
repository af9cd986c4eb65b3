SELECT item AS Harmonize, wineid AS WineID, position FROM food_items
QUALIFY row_number() OVER (PARTITION BY item ORDER BY wineid, position) = 1
