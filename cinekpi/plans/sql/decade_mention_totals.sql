WITH mentions AS (
  SELECT movie_id, decennie, runtime_final, budget_tmdb, revenue_tmdb,
         unnest(coalesce(string_split(genres_final, ','), [NULL::VARCHAR])) AS genres_final
  FROM movies
)
SELECT decennie, count(*) AS total_decennie
FROM mentions WHERE decennie IS NOT NULL AND genres_final IS NOT NULL
GROUP BY decennie ORDER BY decennie
