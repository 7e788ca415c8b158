SELECT * FROM active_rows
