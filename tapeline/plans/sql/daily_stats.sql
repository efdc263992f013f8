SELECT * FROM stored_statistics
