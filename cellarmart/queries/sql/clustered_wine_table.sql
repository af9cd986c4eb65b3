SELECT * REPLACE (translate(Vintages, '[]', '') AS Vintages) FROM staged_wine_files
WHERE ABV + Avg_Rating IS NOT NULL AND Acidity || Body || Country || Elaborate || Type || WineName IS NOT NULL
