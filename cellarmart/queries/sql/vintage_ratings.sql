WITH measured AS (
    SELECT wineid, vintage, count(*) AS rating_count, round(avg(rating)::DECIMAL(24, 14), 2)::DOUBLE AS avg_rating,
           coalesce(list_contains(items, vintage), false) AS listed
    FROM ratings JOIN wines USING (wineid) LEFT JOIN lists ON list_text = vintages
    WHERE rating IS NOT NULL GROUP BY ALL
)
SELECT *, CASE WHEN listed THEN row_number() OVER (
    PARTITION BY wineid, listed ORDER BY avg_rating DESC, rating_count DESC, vintage) END AS position
FROM measured
