SELECT movie_id, genres_final,
       CAST(len(string_split(genres_final, ',')) - len(list_distinct(string_split(genres_final, ','))) AS INTEGER) AS repeats
FROM movies
WHERE genres_final IS NOT NULL
  AND len(string_split(genres_final, ',')) > len(list_distinct(string_split(genres_final, ',')))
