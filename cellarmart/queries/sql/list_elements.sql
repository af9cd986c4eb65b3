SELECT wineid, list_name, position, item
FROM (UNPIVOT wines ON grapes, harmonize, vintages INTO NAME list_name VALUE list_text)
JOIN list_items USING (list_text)
