WITH mentions AS (
  SELECT movie_id, decennie, runtime_final, budget_tmdb, revenue_tmdb,
         unnest(coalesce(string_split(genres_final, ','), [NULL::VARCHAR])) AS genres_final
  FROM movies
)
SELECT decennie, genres_final, avg((revenue_tmdb - budget_tmdb) / budget_tmdb) AS roi, count(*) AS mentions
FROM mentions WHERE decennie IS NOT NULL AND genres_final IS NOT NULL AND budget_tmdb > 0 AND revenue_tmdb > 0 AND NOT isnan(budget_tmdb) AND NOT isnan(revenue_tmdb)
GROUP BY decennie, genres_final ORDER BY decennie, genres_final
