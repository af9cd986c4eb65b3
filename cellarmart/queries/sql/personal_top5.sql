WITH favourites AS (
    SELECT userid, country, type FROM likes JOIN shown USING (wineid) GROUP BY userid, country, type
    QUALIFY row_number() OVER (PARTITION BY userid ORDER BY count(*) DESC, country, type) = 1
)
SELECT userid, row_number() OVER (PARTITION BY userid ORDER BY avg_rating DESC, wineid) AS position,
       country, type, wineid, avg_rating
FROM favourites JOIN shown USING (country, type) ANTI JOIN ratings USING (userid, wineid) QUALIFY position <= 5
