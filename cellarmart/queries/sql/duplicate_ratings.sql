SELECT ratingid, min(ratingid) OVER alike AS copy_of, count(*) OVER alike AS times_stored,
       userid, wineid, vintage, rating, date
FROM ratings WHERE userid IS NOT NULL AND date IS NOT NULL
WINDOW alike AS (PARTITION BY userid, wineid, vintage, rating, date) QUALIFY ratingid > copy_of
