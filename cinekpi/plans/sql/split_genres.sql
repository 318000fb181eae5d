SELECT movie_id, string_split(genres_final, ',') AS genres FROM movies
