SELECT DISTINCT * FROM movies
