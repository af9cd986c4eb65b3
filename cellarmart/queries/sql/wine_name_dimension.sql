SELECT 1000000 + row_number() OVER (ORDER BY min(wineid)) AS nameid, winename, min(wineid) AS first_wineid,
       count(*) AS wine_count, max(avg_rating) AS max_rating
FROM wines LEFT JOIN scores USING (wineid) WHERE winename IS NOT NULL GROUP BY winename
