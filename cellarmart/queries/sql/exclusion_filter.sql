SELECT wineid, regionname, type, winename, avg_rating FROM cards c
WHERE NOT EXISTS (
    SELECT 1 FROM card_picks p WHERE kind = 'exclude' AND p.type = c.type AND p.winename = c.winename
                                 AND p.regionname IS NOT DISTINCT FROM c.regionname)
