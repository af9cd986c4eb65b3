SELECT item AS pairing, count(*) AS lost_rows, count(DISTINCT wineid) AS wine_count,
       count(DISTINCT wineid) FILTER (wineid NOT IN (SELECT wineid FROM links)) AS stranded_wines,
       (SELECT min(snacks) FROM pairing_pictures
        WHERE replace(lower(snacks), ' ', '') = replace(lower(item), ' ', '')) AS suggestion
FROM food_items WHERE item IS NOT NULL AND item NOT IN (SELECT snacks FROM pairing_pictures) GROUP BY item
