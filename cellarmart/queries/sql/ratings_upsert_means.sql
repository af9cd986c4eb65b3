WITH latest AS (
    SELECT ratingid, wineid, rating FROM checked_ratings WHERE problem IS NULL
    QUALIFY row_number() OVER (PARTITION BY ratingid ORDER BY arrivalid DESC) = 1
), merged AS (
    SELECT wineid, count(rating) AS new_count, round(avg(rating)::DECIMAL(24, 14), 2)::DOUBLE AS new_rating
    FROM (SELECT * FROM latest
          UNION ALL SELECT ratingid, wineid, rating FROM ratings ANTI JOIN latest USING (ratingid))
    GROUP BY wineid
)
SELECT wineid, coalesce(rating_count, 0) AS old_count, coalesce(new_count, 0) AS new_count,
       avg_rating AS old_rating, new_rating
FROM scores FULL JOIN merged USING (wineid) WHERE wineid IS NOT NULL
