WITH required(table_name, row_key, column_name, is_missing) AS (
    SELECT 'wines_table', WineID,
           unnest(['ABV', 'Acidity', 'Body', 'Country', 'Elaborate', 'Type', 'WineName', 'Avg_Rating']),
           unnest([ABV::VARCHAR, Acidity, Body, Country, Elaborate, Type, WineName, Avg_Rating::VARCHAR]) IS NULL
    FROM staged_wine_files
    UNION ALL SELECT 'regions_table', wineid, unnest(['RegionID', 'RegionName']),
                     unnest([regionid::VARCHAR, nullif(regionname, '')]) IS NULL FROM wines
    UNION ALL SELECT 'joined_table', wineid, unnest(['RegionID', 'WineryID']), unnest([regionid, wineryid]) IS NULL
              FROM wines SEMI JOIN links USING (wineid)
    UNION ALL SELECT 'wineries_table', wineryid, 'WineryName', coalesce(wineryname, '') = '' FROM wineries
)
SELECT table_name, row_key, column_name FROM required WHERE is_missing
