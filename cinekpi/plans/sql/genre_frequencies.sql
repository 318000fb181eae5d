WITH mentions AS (
  SELECT movie_id, decennie, runtime_final, budget_tmdb, revenue_tmdb,
         unnest(coalesce(string_split(genres_final, ','), [NULL::VARCHAR])) AS genres_final
  FROM movies
), counts AS (SELECT genres_final, count(*) AS c FROM mentions WHERE genres_final IS NOT NULL GROUP BY genres_final)
SELECT genres_final, c AS count FROM counts ORDER BY c DESC, genres_final
