SELECT * FROM best_rated
