SELECT * FROM training_ratings
