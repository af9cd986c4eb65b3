WITH dated AS (
    SELECT wineid, date_trunc('month', date)::DATE AS month_start, rating FROM ratings
    WHERE wineid IS NOT NULL AND rating IS NOT NULL AND date IS NOT NULL
)
SELECT DISTINCT wineid, month_start, count(*) OVER this_month AS rating_count,
       round((avg(rating) OVER this_month)::DECIMAL(24, 14), 2)::DOUBLE AS month_rating,
       round((avg(rating) OVER last_year)::DECIMAL(24, 14), 2)::DOUBLE AS year_rating,
       count(*) OVER so_far AS running_count,
       round((avg(rating) OVER so_far)::DECIMAL(24, 14), 2)::DOUBLE AS running_rating
FROM dated
WINDOW this_month AS (PARTITION BY wineid, month_start), so_far AS (PARTITION BY wineid ORDER BY month_start),
       last_year AS (PARTITION BY wineid ORDER BY month_start RANGE INTERVAL 11 MONTHS PRECEDING)
