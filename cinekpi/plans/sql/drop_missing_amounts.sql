WITH mentions AS (
  SELECT movie_id, decennie, runtime_final, budget_tmdb, revenue_tmdb,
         unnest(coalesce(string_split(genres_final, ','), [NULL::VARCHAR])) AS genres_final
  FROM movies
)
SELECT movie_id, genres_final, budget_tmdb, revenue_tmdb FROM mentions
WHERE genres_final IS NOT NULL AND budget_tmdb IS NOT NULL AND revenue_tmdb IS NOT NULL
  AND NOT isnan(budget_tmdb) AND NOT isnan(revenue_tmdb)
