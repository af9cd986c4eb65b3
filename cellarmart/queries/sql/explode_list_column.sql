SELECT wineid AS WineID, position, item AS Harmonize FROM food_items
