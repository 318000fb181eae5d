WITH base AS (SELECT genres_final FROM movies WHERE genres_final IS NOT NULL),
pieces AS (SELECT unnest(list_distinct(string_split(genres_final, ','))) AS genres_final FROM base)
SELECT genres_final, count(*) AS films, CAST(count(*) AS DOUBLE) * 100 / (SELECT count(*) FROM base) AS pct_films
FROM pieces GROUP BY genres_final ORDER BY genres_final
