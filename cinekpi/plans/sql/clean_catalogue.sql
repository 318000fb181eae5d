WITH newest AS (
  SELECT movie_id, max(loaded_at) AS loaded_at FROM movies GROUP BY movie_id
), films AS (
  SELECT movie_id, max(title) AS title, trim(max(decennie), e' \t\n\r') AS decade, max(genres_final) AS genres,
    max(CASE WHEN NOT isnan(runtime_final) THEN runtime_final END) AS runtime_final,
    max(CASE WHEN NOT isnan(budget_tmdb) THEN budget_tmdb END) AS budget_tmdb,
    max(CASE WHEN NOT isnan(revenue_tmdb) THEN revenue_tmdb END) AS revenue_tmdb
  FROM newest JOIN movies USING (movie_id, loaded_at) GROUP BY movie_id
), labels AS (
  SELECT trim(unnest(string_split(genres_final, ',')), e' \t\n\r') AS label FROM movies
), spellings AS (
  SELECT DISTINCT ON (form) lower(label) AS form, label FROM (SELECT label, count(*) AS n FROM labels GROUP BY label)
  ORDER BY form, n DESC, label
), pieces AS (
  SELECT movie_id, lower(trim(piece, e' \t\n\r')) AS form, min(place) AS place
  FROM (SELECT movie_id, unnest(string_split(genres, ',')) AS piece, generate_subscripts(string_split(genres, ','), 1) AS place FROM films)
  GROUP BY 1, 2
), named AS (
  SELECT movie_id, string_agg(label, ',' ORDER BY place) AS genres_final FROM pieces JOIN spellings USING (form) WHERE form <> '' GROUP BY movie_id
)
SELECT movie_id AS film_id, nullif(trim(title, e' \t\n\r'), '') AS title,
  CASE WHEN regexp_full_match(decade, '[+-]?[0-9]+(\.0*)?') THEN CAST(CAST(decade AS DOUBLE) AS BIGINT)
    WHEN regexp_full_match(decade, '[0-9]{4}s') THEN CAST(left(decade, 4) AS BIGINT) END AS decennie,
  runtime_final, genres_final, budget_tmdb, revenue_tmdb
FROM films LEFT JOIN named USING (movie_id)
