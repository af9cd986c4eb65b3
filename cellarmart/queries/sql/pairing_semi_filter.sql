SELECT wineid, winename, type, country, avg_rating FROM shown
WHERE wineid IN (SELECT wineid FROM links WHERE item = 'Roast Goose')
