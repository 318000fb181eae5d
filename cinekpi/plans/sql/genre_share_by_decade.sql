WITH mentions AS (
  SELECT movie_id, decennie, runtime_final, budget_tmdb, revenue_tmdb,
         unnest(coalesce(string_split(genres_final, ','), [NULL::VARCHAR])) AS genres_final
  FROM movies
), counts AS (SELECT genres_final, count(*) AS c FROM mentions WHERE genres_final IS NOT NULL GROUP BY genres_final), top AS (SELECT genres_final FROM counts ORDER BY c DESC, genres_final LIMIT 8),
pairs AS (
  SELECT decennie, genres_final, count(*) AS nb_films FROM mentions
  WHERE decennie IS NOT NULL AND genres_final IS NOT NULL GROUP BY decennie, genres_final
),
shares AS (
  SELECT decennie, genres_final, nb_films,
         CAST(sum(nb_films) OVER (PARTITION BY decennie) AS BIGINT) AS total_decennie
  FROM pairs
)
SELECT decennie, genres_final, nb_films, total_decennie,
       CAST(nb_films AS DOUBLE) * 100 / total_decennie AS pourcentage
FROM shares WHERE genres_final IN (SELECT genres_final FROM top)
ORDER BY decennie, genres_final
