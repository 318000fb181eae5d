WITH versions AS (
  SELECT movie_id, title, decennie, runtime_final, genres_final, budget_tmdb, revenue_tmdb,
         count(*) AS n, min(loaded_at) AS first_at, max(loaded_at) AS last_at
  FROM movies GROUP BY ALL
)
SELECT movie_id, sum(n)::BIGINT AS deliveries, count(*) AS versions,
       min(first_at) AS first_loaded_at, max(last_at) AS last_loaded_at,
       list_filter([
         CASE WHEN count(DISTINCT {'v': title}) > 1 THEN 'title' END,
         CASE WHEN count(DISTINCT {'v': decennie}) > 1 THEN 'decennie' END,
         CASE WHEN count(DISTINCT {'v': runtime_final}) > 1 THEN 'runtime_final' END,
         CASE WHEN count(DISTINCT {'v': genres_final}) > 1 THEN 'genres_final' END,
         CASE WHEN count(DISTINCT {'v': budget_tmdb}) > 1 THEN 'budget_tmdb' END,
         CASE WHEN count(DISTINCT {'v': revenue_tmdb}) > 1 THEN 'revenue_tmdb' END
       ], lambda x: x IS NOT NULL) AS changed_columns
FROM versions GROUP BY movie_id
