SELECT 'wineries' AS table_name, * FROM winery_outcomes UNION ALL SELECT 'wines', * FROM wine_outcomes
