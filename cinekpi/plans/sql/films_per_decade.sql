SELECT decennie, count(*) AS rows, count(DISTINCT movie_id) AS films
FROM movies WHERE decennie IS NOT NULL GROUP BY decennie ORDER BY decennie
