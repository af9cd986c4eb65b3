WITH rechecked AS (
    SELECT * REPLACE (if(
        problem = 'unknown_wine' AND wineid IN (SELECT row_key FROM wine_outcomes WHERE outcome = 'appended'),
        NULL, problem) AS problem)
    FROM checked_ratings
), outcomes(table_name, outcome) AS (
    SELECT 'wineries', outcome FROM winery_outcomes
    UNION ALL SELECT 'wines', outcome FROM wine_outcomes
    UNION ALL SELECT 'ratings', CASE WHEN problem IS NOT NULL THEN problem
        WHEN ratingid IN (SELECT ratingid FROM ratings)
          OR row_number() OVER (PARTITION BY ratingid, problem ORDER BY arrivalid) > 1 THEN 'duplicate_key'
        ELSE 'appended' END FROM rechecked
)
SELECT table_name, outcome, count(*) AS submissions FROM outcomes GROUP BY ALL
