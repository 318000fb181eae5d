WITH mentions AS (
  SELECT movie_id, decennie, runtime_final, budget_tmdb, revenue_tmdb,
         unnest(coalesce(string_split(genres_final, ','), [NULL::VARCHAR])) AS genres_final
  FROM movies
),
measures AS (
  SELECT decennie, genres_final, CASE WHEN isnan(runtime_final) THEN NULL ELSE runtime_final END AS rt,
         CASE WHEN budget_tmdb > 0 AND revenue_tmdb > 0 AND NOT isnan(budget_tmdb) AND NOT isnan(revenue_tmdb) THEN (revenue_tmdb - budget_tmdb) / budget_tmdb END AS roi
  FROM mentions
)
SELECT decennie, genres_final, count(*) AS mentions, sum(rt) AS runtime_sum, count(rt) AS runtime_count,
       sum(roi) AS roi_sum, count(roi) AS roi_count
FROM measures GROUP BY decennie, genres_final
