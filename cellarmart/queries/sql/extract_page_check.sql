SELECT pageid, endpoint, status, CASE WHEN status = 'ok' THEN json_array_length(payload)::BIGINT END AS record_count,
       CASE WHEN status = 'ok' THEN nullif(min(pageid) OVER (PARTITION BY endpoint, payload), pageid) END AS repeat_of
FROM page_states
