WITH months AS (
  SELECT DISTINCT CAST(date_trunc('month', loaded_at) AS DATE) AS month FROM movies
), newest AS (
  SELECT month, movie_id, max(loaded_at) AS loaded_at
  FROM months JOIN movies ON CAST(date_trunc('month', loaded_at) AS DATE) <= month GROUP BY month, movie_id
), films AS (
  SELECT month, movie_id, max(decennie) AS decennie, max(genres_final) AS genres_final,
    max(CASE WHEN NOT isnan(runtime_final) THEN runtime_final END) AS runtime,
    max(CASE WHEN NOT isnan(budget_tmdb) THEN budget_tmdb END) AS budget,
    max(CASE WHEN NOT isnan(revenue_tmdb) THEN revenue_tmdb END) AS revenue
  FROM newest JOIN movies USING (movie_id, loaded_at) GROUP BY month, movie_id
), mentions AS (
  SELECT month, decennie, runtime, CASE WHEN budget > 0 AND revenue > 0 THEN (revenue - budget) / budget END AS roi,
    unnest(string_split(genres_final, ',')) AS genre
  FROM films
), pairs AS (
  SELECT month, decennie, genre, count(*) AS n, avg(runtime) AS runtime
  FROM mentions WHERE decennie IS NOT NULL GROUP BY month, decennie, genre
)
SELECT month, 'runtime_by_decade' AS kpi, decennie, NULL AS genres_final, avg(runtime) AS value
FROM films WHERE decennie IS NOT NULL GROUP BY month, decennie
UNION ALL
SELECT month, 'genre_share_all', NULL, genre, 100.0 * count(*) / sum(count(*)) OVER (PARTITION BY month) FROM mentions GROUP BY month, genre
UNION ALL
SELECT month, 'genre_share_by_decade_all', decennie, genre, 100.0 * n / sum(n) OVER (PARTITION BY month, decennie) FROM pairs
UNION ALL
SELECT month, 'roi_by_genre_all', NULL, genre, avg(roi) FROM mentions WHERE roi IS NOT NULL GROUP BY month, genre
UNION ALL
SELECT month, 'runtime_by_decade_genre_all', decennie, genre, runtime FROM pairs
