SELECT requestid, country FROM request_winners JOIN wines USING (wineid)
