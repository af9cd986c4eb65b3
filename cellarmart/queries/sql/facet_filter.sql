SELECT wineid, winename, abv, acidity, body, wine_url, avg_rating FROM shown JOIN wine_pairings USING (wineid)
WHERE country = 'Valdorenne' AND type = 'Red' AND pairing = 'Braised Oxtail'
