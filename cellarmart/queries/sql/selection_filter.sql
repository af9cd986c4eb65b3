SELECT DISTINCT wineid, wine_url, winename, acidity, type, country, abv, avg_rating, regionname FROM selections
