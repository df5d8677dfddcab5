SELECT * FROM stays
