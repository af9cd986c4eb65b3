SELECT arrivalid, ratingid, userid, r.wineid, vintage, rating, date, coalesce(problem, 'landed') AS outcome,
       if(problem IS NULL, country, NULL) AS country, if(problem IS NULL, type, NULL) AS type
FROM checked_ratings r LEFT JOIN wines USING (wineid)
