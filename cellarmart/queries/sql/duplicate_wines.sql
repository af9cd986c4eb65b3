SELECT wineid, min(wineid) OVER alike AS copy_of, count(*) OVER alike AS times_stored,
       wineryid, winename, type, regionid, grapes
FROM wines WHERE wineryid IS NOT NULL AND winename IS NOT NULL
WINDOW alike AS (PARTITION BY wineryid, winename, type, regionid, grapes) QUALIFY wineid > copy_of
