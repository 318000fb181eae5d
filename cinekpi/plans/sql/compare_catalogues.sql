WITH typed AS (
  SELECT movie_id, loaded_at, title AS title_value, CASE WHEN regexp_full_match(trim(decennie), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(decennie) AS DOUBLE) END AS decennie_value, CASE WHEN NOT isnan(runtime_final) THEN runtime_final END AS runtime_final_value, genres_final AS genres_final_value, CASE WHEN NOT isnan(budget_tmdb) THEN budget_tmdb END AS budget_tmdb_value, CASE WHEN NOT isnan(revenue_tmdb) THEN revenue_tmdb END AS revenue_tmdb_value
  FROM movies
), last_load AS (SELECT movie_id, max(loaded_at) AS loaded_at FROM movies GROUP BY movie_id),
newest AS (
  SELECT movie_id, max(title_value) AS title, max(decennie_value) AS decennie, max(runtime_final_value) AS runtime_final, max(genres_final_value) AS genres_final, max(budget_tmdb_value) AS budget_tmdb, max(revenue_tmdb_value) AS revenue_tmdb
  FROM typed JOIN last_load USING (movie_id, loaded_at) GROUP BY movie_id
), clean AS (
  SELECT film_id, title AS title, CAST(decennie AS DOUBLE) AS decennie, CASE WHEN NOT isnan(runtime_final) THEN runtime_final END AS runtime_final, genres_final AS genres_final, CASE WHEN NOT isnan(budget_tmdb) THEN budget_tmdb END AS budget_tmdb, CASE WHEN NOT isnan(revenue_tmdb) THEN revenue_tmdb END AS revenue_tmdb
  FROM films_clean
)
SELECT 'movie_id' AS column_name, count(*) FILTER (movie_id = film_id) AS equal, 0 AS different,
  count(*) FILTER (film_id IS NULL) AS only_movies, count(*) FILTER (movie_id IS NULL) AS only_clean, 0 AS both_missing
FROM newest FULL JOIN clean ON movie_id = film_id
UNION ALL
SELECT 'title', count(*) FILTER (m.title = c.title), count(*) FILTER (m.title <> c.title), count(*) FILTER (m.title IS NOT NULL AND c.title IS NULL),
  count(*) FILTER (m.title IS NULL AND c.title IS NOT NULL), count(*) FILTER (m.title IS NULL AND c.title IS NULL)
FROM newest m JOIN clean c ON m.movie_id = c.film_id
UNION ALL
SELECT 'decennie', count(*) FILTER (m.decennie = c.decennie), count(*) FILTER (m.decennie <> c.decennie), count(*) FILTER (m.decennie IS NOT NULL AND c.decennie IS NULL),
  count(*) FILTER (m.decennie IS NULL AND c.decennie IS NOT NULL), count(*) FILTER (m.decennie IS NULL AND c.decennie IS NULL)
FROM newest m JOIN clean c ON m.movie_id = c.film_id
UNION ALL
SELECT 'runtime_final', count(*) FILTER (m.runtime_final = c.runtime_final), count(*) FILTER (m.runtime_final <> c.runtime_final), count(*) FILTER (m.runtime_final IS NOT NULL AND c.runtime_final IS NULL),
  count(*) FILTER (m.runtime_final IS NULL AND c.runtime_final IS NOT NULL), count(*) FILTER (m.runtime_final IS NULL AND c.runtime_final IS NULL)
FROM newest m JOIN clean c ON m.movie_id = c.film_id
UNION ALL
SELECT 'genres_final', count(*) FILTER (m.genres_final = c.genres_final), count(*) FILTER (m.genres_final <> c.genres_final), count(*) FILTER (m.genres_final IS NOT NULL AND c.genres_final IS NULL),
  count(*) FILTER (m.genres_final IS NULL AND c.genres_final IS NOT NULL), count(*) FILTER (m.genres_final IS NULL AND c.genres_final IS NULL)
FROM newest m JOIN clean c ON m.movie_id = c.film_id
UNION ALL
SELECT 'budget_tmdb', count(*) FILTER (m.budget_tmdb = c.budget_tmdb), count(*) FILTER (m.budget_tmdb <> c.budget_tmdb), count(*) FILTER (m.budget_tmdb IS NOT NULL AND c.budget_tmdb IS NULL),
  count(*) FILTER (m.budget_tmdb IS NULL AND c.budget_tmdb IS NOT NULL), count(*) FILTER (m.budget_tmdb IS NULL AND c.budget_tmdb IS NULL)
FROM newest m JOIN clean c ON m.movie_id = c.film_id
UNION ALL
SELECT 'revenue_tmdb', count(*) FILTER (m.revenue_tmdb = c.revenue_tmdb), count(*) FILTER (m.revenue_tmdb <> c.revenue_tmdb), count(*) FILTER (m.revenue_tmdb IS NOT NULL AND c.revenue_tmdb IS NULL),
  count(*) FILTER (m.revenue_tmdb IS NULL AND c.revenue_tmdb IS NOT NULL), count(*) FILTER (m.revenue_tmdb IS NULL AND c.revenue_tmdb IS NULL)
FROM newest m JOIN clean c ON m.movie_id = c.film_id
