WITH dated AS (
    SELECT country, type, wineid, rating, date_trunc('quarter', date)::DATE AS quarter
    FROM ratings JOIN wines USING (wineid)
    WHERE rating IS NOT NULL AND date IS NOT NULL AND country IS NOT NULL AND type IS NOT NULL
), quarters AS (
    SELECT country, type, quarter AS quarter_start, avg(rating) AS group_rating FROM dated GROUP BY ALL
), standings AS (
    SELECT country, type, quarter_start, wineid, count(*) FILTER (quarter < quarter_start) AS prior_count,
           round((avg(rating) FILTER (quarter < quarter_start))::DECIMAL(24, 14), 2)::DOUBLE AS prior_rating,
           count(*) FILTER (quarter = quarter_start) AS quarter_count,
           avg(rating) FILTER (quarter = quarter_start) AS quarter_rating, group_rating
    FROM quarters JOIN dated USING (country, type) GROUP BY country, type, quarter_start, wineid, group_rating
)
SELECT country, type, quarter_start,
       row_number() OVER (PARTITION BY country, type, quarter_start ORDER BY prior_rating DESC, wineid) AS position,
       wineid, prior_count, prior_rating, quarter_count, quarter_rating, group_rating
FROM standings WHERE prior_count > 0 QUALIFY position <= 5
