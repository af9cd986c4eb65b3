SELECT wineid AS WineID, winename AS WineName, type AS Type, elaborate AS Elaborate, grapes AS Grapes, abv AS ABV,
       body AS Body, acidity AS Acidity, vintages AS Vintages, harmonize AS Harmonize, wineryid AS WineryID,
       code AS Code, country AS Country, regionid AS RegionID, regionname AS RegionName, url AS wine_url
FROM wines
