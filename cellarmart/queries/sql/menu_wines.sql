SELECT a.pairing AS first_pairing, b.pairing AS second_pairing,
       row_number() OVER (PARTITION BY a.pairing, b.pairing ORDER BY avg_rating DESC, wineid) AS position,
       wineid, winename, country, avg_rating
FROM shown JOIN wine_pairings a USING (wineid) JOIN wine_pairings b USING (wineid)
WHERE a.pairing < b.pairing QUALIFY position <= 5
