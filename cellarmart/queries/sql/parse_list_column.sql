SELECT wineid, to_json(g.items)::VARCHAR AS grapes, to_json(h.items)::VARCHAR AS harmonize,
       to_json(v.items)::VARCHAR AS vintages
FROM wines LEFT JOIN lists g ON g.list_text = grapes LEFT JOIN lists h ON h.list_text = harmonize
LEFT JOIN lists v ON v.list_text = vintages
