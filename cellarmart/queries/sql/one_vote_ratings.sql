WITH marked AS (
    SELECT wineid, rating, userid IS NOT NULL AND row_number() OVER (
        PARTITION BY wineid, userid ORDER BY date DESC NULLS LAST, ratingid DESC) = 1 AS is_vote
    FROM ratings WHERE wineid IS NOT NULL AND rating IS NOT NULL
)
SELECT wineid, count(*) AS rating_count, round(avg(rating)::DECIMAL(24, 14), 2)::DOUBLE AS avg_rating,
       count(*) FILTER (is_vote) AS vote_count,
       round((avg(rating) FILTER (is_vote))::DECIMAL(24, 14), 2)::DOUBLE AS vote_rating
FROM marked GROUP BY wineid
