WITH mentions AS (
  SELECT decennie, runtime_final,
         unnest(coalesce(string_split(genres_final, ','), [NULL::VARCHAR])) AS genres_final
  FROM films_clean
), counts AS (SELECT genres_final, count(*) AS c FROM mentions WHERE genres_final IS NOT NULL GROUP BY genres_final), top AS (SELECT genres_final FROM counts ORDER BY c DESC, genres_final LIMIT 6)
SELECT decennie, genres_final, avg(runtime_final) AS runtime_final, CAST(decennie AS DOUBLE) AS decennie_num
FROM mentions
WHERE decennie IS NOT NULL AND genres_final IN (SELECT genres_final FROM top)
GROUP BY decennie, genres_final
ORDER BY decennie_num, genres_final
