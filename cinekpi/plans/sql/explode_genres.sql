WITH mentions AS (
  SELECT movie_id, decennie, runtime_final, budget_tmdb, revenue_tmdb,
         unnest(coalesce(string_split(genres_final, ','), [NULL::VARCHAR])) AS genres_final
  FROM movies
)
SELECT movie_id, decennie, runtime_final, genres_final, budget_tmdb, revenue_tmdb FROM mentions
