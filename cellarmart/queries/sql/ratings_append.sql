SELECT arrivalid, ratingid, wineid, rating, CASE WHEN problem IS NOT NULL THEN problem
    WHEN ratingid IN (SELECT ratingid FROM ratings)
      OR row_number() OVER (PARTITION BY ratingid, problem ORDER BY arrivalid) > 1 THEN 'duplicate_key'
    ELSE 'appended' END AS outcome
FROM checked_ratings
