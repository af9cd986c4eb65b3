SELECT harmonizeid AS HarmonizeID, item AS Harmonize FROM food_keys
