SELECT wineid, translate(vintages, '[]', '') AS vintages FROM wines
