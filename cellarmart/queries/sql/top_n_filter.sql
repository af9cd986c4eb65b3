SELECT wineid, winename, avg_rating, pairing, harmonize_url
FROM (SELECT * FROM shown ORDER BY avg_rating DESC, wineid LIMIT 5) JOIN wine_pairings USING (wineid)
