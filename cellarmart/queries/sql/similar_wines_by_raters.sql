WITH counted AS (SELECT *, count(*) OVER (PARTITION BY wineid) AS likers FROM likes
), pairs AS (
    SELECT a.wineid, b.wineid AS other_wineid, count(*) AS common_likers,
           count(*) / sqrt(a.likers * b.likers) AS similarity
    FROM counted a JOIN counted b ON a.userid = b.userid AND a.wineid <> b.wineid
    GROUP BY a.wineid, b.wineid, a.likers, b.likers HAVING count(*) >= 2
)
SELECT wineid, row_number() OVER (PARTITION BY wineid ORDER BY round(similarity, 9) DESC, other_wineid) AS position,
       other_wineid, common_likers, similarity
FROM pairs QUALIFY position <= 5
