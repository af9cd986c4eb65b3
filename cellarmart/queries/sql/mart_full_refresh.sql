WITH candidates(table_name, complete) AS (
    SELECT 'wines_table_clustered', ABV + Avg_Rating IS NOT NULL
           AND Acidity || Body || Country || Elaborate || Type || WineName IS NOT NULL FROM staged_wine_files
    UNION ALL SELECT 'wineries_table', coalesce(wineryname, '') <> '' FROM wineries
    UNION ALL SELECT 'regions_table', regionid IS NOT NULL AND coalesce(regionname, '') <> ''
              FROM (SELECT DISTINCT regionid, regionname FROM wines)
    UNION ALL SELECT 'harmonize_table', item <> '' FROM (SELECT DISTINCT item FROM links)
    UNION ALL SELECT 'joined_table', regionid IS NOT NULL AND wineryid IS NOT NULL FROM links
    UNION ALL SELECT unnest(
        ['wines_table_clustered', 'wineries_table', 'regions_table', 'harmonize_table', 'joined_table']), NULL
)
SELECT table_name, count(*) FILTER (complete) AS loaded_rows, count(*) FILTER (NOT complete) AS rejected_rows
FROM candidates GROUP BY table_name
