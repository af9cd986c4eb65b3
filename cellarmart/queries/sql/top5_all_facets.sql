SELECT * FROM setting_ranks WHERE position <= 5
