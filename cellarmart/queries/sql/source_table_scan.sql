SELECT * FROM wines
