WITH ranked AS (
  -- The newest row per film. Rows tied on load time resolve to the greatest
  -- row, compared column by column with null below every value.
  SELECT movie_id, max({'o': loaded_at,
      'title': {'known': title IS NOT NULL, 'v': title},
      'decennie': {'known': decennie IS NOT NULL, 'v': decennie},
      'runtime_final': {'known': runtime_final IS NOT NULL, 'v': runtime_final},
      'genres_final': {'known': genres_final IS NOT NULL, 'v': genres_final},
      'budget_tmdb': {'known': budget_tmdb IS NOT NULL, 'v': budget_tmdb},
      'revenue_tmdb': {'known': revenue_tmdb IS NOT NULL, 'v': revenue_tmdb}}) AS r
  FROM movies GROUP BY movie_id
), latest AS (
  -- Labels that stand for a whole number are merged under it.
  SELECT CASE WHEN regexp_full_match(trim(r.decennie.v), '[+-]?([0-9]+\.?0*)')
              THEN CAST(CAST(CAST(trim(r.decennie.v) AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE r.decennie.v END AS decennie,
         r.runtime_final.v AS runtime_final FROM ranked
), l AS (
  SELECT decennie, avg(CASE WHEN isnan(runtime_final) THEN NULL ELSE runtime_final END) AS runtime_latest,
         count(*) AS rows_latest
  FROM latest WHERE decennie IS NOT NULL GROUP BY decennie
), c AS (
  SELECT CAST(decennie AS VARCHAR) AS decennie,
         avg(CASE WHEN isnan(runtime_final) THEN NULL ELSE runtime_final END) AS runtime_clean,
         count(*) AS rows_clean
  FROM films_clean WHERE decennie IS NOT NULL GROUP BY 1
)
SELECT coalesce(l.decennie, c.decennie) AS decennie, runtime_latest, coalesce(rows_latest, 0) AS rows_latest,
       runtime_clean, coalesce(rows_clean, 0) AS rows_clean, runtime_latest - runtime_clean AS runtime_change
FROM l FULL OUTER JOIN c ON l.decennie = c.decennie
ORDER BY decennie
