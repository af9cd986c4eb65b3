SELECT avg_rating, wineid FROM scores
