SELECT * FROM store_values
