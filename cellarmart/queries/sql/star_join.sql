SELECT l.wineid, regionid, wineryid, item AS pairing, harmonize_url, regionname, wineryname,
       WineName AS winename, Type AS type, Country AS country, ABV AS abv, Avg_Rating AS avg_rating
FROM links l LEFT JOIN region_names USING (regionid) LEFT JOIN wineries USING (wineryid)
LEFT JOIN staged_wines w ON w.WineID = l.wineid AND ABV + Avg_Rating IS NOT NULL
      AND Acidity || Body || Country || Elaborate || Type || WineName IS NOT NULL
WHERE regionid IS NOT NULL AND wineryid IS NOT NULL
