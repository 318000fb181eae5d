WITH mentions AS (
  SELECT movie_id, decennie, runtime_final, budget_tmdb, revenue_tmdb,
         unnest(coalesce(string_split(genres_final, ','), [NULL::VARCHAR])) AS genres_final
  FROM movies
), counts AS (SELECT genres_final, count(*) AS c FROM mentions WHERE genres_final IS NOT NULL GROUP BY genres_final), top AS (SELECT genres_final FROM counts ORDER BY c DESC, genres_final LIMIT 6)
SELECT decennie, genres_final, avg(CASE WHEN isnan(runtime_final) THEN NULL ELSE runtime_final END) AS runtime_final, CASE WHEN regexp_full_match(trim(decennie), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(decennie) AS DOUBLE) END AS decennie_num
FROM mentions WHERE decennie IS NOT NULL AND genres_final IS NOT NULL AND genres_final IN (SELECT genres_final FROM top)
GROUP BY decennie, genres_final
ORDER BY decennie_num NULLS LAST, decennie, genres_final
