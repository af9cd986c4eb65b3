SELECT requestid, wineid, pairing, harmonize_url FROM request_winners JOIN wine_pairings USING (wineid)
WHERE asked_pairing IS NULL OR asked_pairing = pairing
