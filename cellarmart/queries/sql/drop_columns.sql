SELECT abv AS ABV, acidity AS Acidity, body AS Body, country AS Country, elaborate AS Elaborate, type AS Type,
       url AS wine_url, vintages AS Vintages, wineid AS WineID, winename AS WineName
FROM wines
