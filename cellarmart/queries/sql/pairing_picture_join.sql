SELECT wineid AS WineID, position, harmonizeid AS HarmonizeID, item AS Harmonize, harmonize_url FROM links
