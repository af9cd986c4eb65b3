SELECT DISTINCT harmonizeid AS HarmonizeID, item AS Harmonize, harmonize_url FROM links
