SELECT wineid AS WineID, position, i.item AS Harmonize, harmonizeid AS HarmonizeID
FROM food_items i JOIN food_keys k ON i.item IS NOT DISTINCT FROM k.item
