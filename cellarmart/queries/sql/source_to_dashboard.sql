SELECT country, row_number() OVER (PARTITION BY country ORDER BY avg_rating DESC, wineid) AS position,
       wineid, winename, type, nullif(wineryname, '') AS wineryname, avg_rating, pairing_count
FROM shown LEFT JOIN wineries USING (wineryid)
JOIN (SELECT wineid, count(*) AS pairing_count FROM wine_pairings WHERE pairing <> '' GROUP BY wineid) USING (wineid)
WHERE '' NOT IN (winename, type, elaborate, body, acidity, country)
QUALIFY position <= 5
