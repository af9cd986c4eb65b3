SELECT * FROM staged_wines
