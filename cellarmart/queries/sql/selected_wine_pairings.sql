SELECT DISTINCT pickid, pairing, harmonize_url FROM selections JOIN wine_pairings USING (wineid)
