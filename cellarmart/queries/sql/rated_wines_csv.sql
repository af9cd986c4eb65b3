SELECT * FROM staged_wine_files
