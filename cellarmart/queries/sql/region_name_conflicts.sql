SELECT regionid, regionname, count(*) AS wine_count, count(*) OVER (PARTITION BY regionid) AS name_count,
       row_number() OVER (PARTITION BY regionid ORDER BY count(*) DESC, regionname) = 1 AS preferred
FROM wines WHERE regionid IS NOT NULL AND regionname IS NOT NULL
GROUP BY regionid, regionname QUALIFY name_count > 1
