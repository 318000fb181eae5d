WITH known AS (
  SELECT movie_id, loaded_at,
    nullif(title, '') AS title,
    CASE WHEN regexp_full_match(trim(decennie), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(decennie) AS DOUBLE) END AS decennie_num,
    CASE WHEN NOT isnan(runtime_final) THEN runtime_final END AS runtime_final,
    nullif(genres_final, '') AS genres_final,
    CASE WHEN budget_tmdb > 0 AND NOT isnan(budget_tmdb) THEN budget_tmdb END AS budget_tmdb,
    CASE WHEN revenue_tmdb > 0 AND NOT isnan(revenue_tmdb) THEN revenue_tmdb END AS revenue_tmdb
  FROM movies
), newest AS (
  SELECT movie_id,
    first(title ORDER BY loaded_at DESC, title DESC) FILTER (title IS NOT NULL) AS title,
    first(decennie_num ORDER BY loaded_at DESC, decennie_num DESC) FILTER (decennie_num IS NOT NULL) AS decennie_num,
    first(runtime_final ORDER BY loaded_at DESC, runtime_final DESC) FILTER (runtime_final IS NOT NULL) AS runtime_final,
    first(genres_final ORDER BY loaded_at DESC, genres_final DESC) FILTER (genres_final IS NOT NULL) AS genres_final,
    first(budget_tmdb ORDER BY loaded_at DESC, budget_tmdb DESC) FILTER (budget_tmdb IS NOT NULL) AS budget_tmdb,
    first(revenue_tmdb ORDER BY loaded_at DESC, revenue_tmdb DESC) FILTER (revenue_tmdb IS NOT NULL) AS revenue_tmdb
  FROM known GROUP BY movie_id
), clean AS (
  SELECT film_id AS movie_id,
    nullif(title, '') AS title,
    CAST(decennie AS DOUBLE) AS decennie_num,
    CASE WHEN NOT isnan(runtime_final) THEN runtime_final END AS runtime_final,
    nullif(genres_final, '') AS genres_final,
    CASE WHEN budget_tmdb > 0 AND NOT isnan(budget_tmdb) THEN budget_tmdb END AS budget_tmdb,
    CASE WHEN revenue_tmdb > 0 AND NOT isnan(revenue_tmdb) THEN revenue_tmdb END AS revenue_tmdb
  FROM films_clean
)
SELECT movie_id, coalesce(m.title, c.title) AS title, coalesce(m.decennie_num, c.decennie_num) AS decennie_num, coalesce(m.runtime_final, c.runtime_final) AS runtime_final, coalesce(m.genres_final, c.genres_final) AS genres_final, coalesce(m.budget_tmdb, c.budget_tmdb) AS budget_tmdb, coalesce(m.revenue_tmdb, c.revenue_tmdb) AS revenue_tmdb
FROM newest m FULL JOIN clean c USING (movie_id)
