SELECT * FROM top_500
