WITH mentions AS (
  SELECT movie_id, decennie, runtime_final, budget_tmdb, revenue_tmdb,
         unnest(coalesce(string_split(genres_final, ','), [NULL::VARCHAR])) AS genres_final
  FROM movies
), counts AS (SELECT genres_final, count(*) AS c FROM mentions WHERE genres_final IS NOT NULL GROUP BY genres_final),
forms AS (SELECT genres_final, lower(trim(genres_final)) AS normal_form, c AS mentions FROM counts)
SELECT genres_final, normal_form, mentions FROM forms
WHERE genres_final = '' OR genres_final <> trim(genres_final)
   OR normal_form IN (SELECT normal_form FROM forms GROUP BY normal_form HAVING count(*) > 1)
ORDER BY normal_form, genres_final
