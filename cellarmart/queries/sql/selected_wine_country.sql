SELECT DISTINCT pickid, country FROM selections
