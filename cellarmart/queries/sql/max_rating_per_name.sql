SELECT winename, max(avg_rating) AS name_rating FROM shown GROUP BY winename
