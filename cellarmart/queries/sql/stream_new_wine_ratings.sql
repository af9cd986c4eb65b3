WITH listed AS (
    SELECT wineid, min(received_at) AS listed_at FROM incoming_wines ANTI JOIN wines USING (wineid)
    WHERE wineid IS NOT NULL GROUP BY wineid
)
SELECT l.wineid, listed_at, count(rating) AS rating_count,
       round(avg(rating)::DECIMAL(24, 14), 2)::DOUBLE AS avg_rating
FROM listed l LEFT JOIN submitted_ratings r
  ON r.wineid = l.wineid AND received_at BETWEEN listed_at - INTERVAL 24 HOURS AND listed_at + INTERVAL 168 HOURS
GROUP BY ALL
