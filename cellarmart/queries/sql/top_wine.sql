SELECT requestid, wineid, wine_url, winename, regionname, acidity, type, country, abv AS avg_abv, avg_rating
FROM request_winners JOIN cards USING (wineid)
