SELECT wineid AS WineID, regionid AS RegionID, wineryid AS WineryID, harmonizeid AS HarmonizeID FROM links
