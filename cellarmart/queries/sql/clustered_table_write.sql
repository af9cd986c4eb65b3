SELECT Type, Country, count(*) AS wine_count, min(WineID) AS first_wineid, max(WineID) AS last_wineid
FROM staged_wines GROUP BY ALL
