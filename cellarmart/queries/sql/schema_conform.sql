SELECT ratingid, userid, wineid, vintage, rating, date FROM submitted_ratings
