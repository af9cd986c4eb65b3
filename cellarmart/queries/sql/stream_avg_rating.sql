SELECT wineid, rating_count, avg_rating, max(date) AS last_date FROM scores JOIN ratings USING (wineid) GROUP BY ALL
