SELECT country, type, pairing, count(*) AS request_count, max(requested_at) AS last_requested_at
FROM facet_requests ANTI JOIN request_winners USING (requestid) GROUP BY ALL
