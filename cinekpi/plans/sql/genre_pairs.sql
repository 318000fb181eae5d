WITH films AS (
  SELECT row_number() OVER () AS film, list_distinct(string_split(genres_final, ',')) AS pieces
  FROM movies WHERE genres_final IS NOT NULL
), listed AS (SELECT film, unnest(pieces) AS genre FROM films),
totals AS (SELECT genre, count(*) AS n FROM listed GROUP BY genre),
pairs AS (
  SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS films
  FROM listed a JOIN listed b ON a.film = b.film AND a.genre < b.genre GROUP BY ALL
)
SELECT genre_a, genre_b, films,
  CAST(films AS DOUBLE) * (SELECT count(*) FROM films) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN totals a ON a.genre = genre_a JOIN totals b ON b.genre = genre_b
