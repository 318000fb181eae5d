SELECT decennie, avg((revenue_tmdb - budget_tmdb) / budget_tmdb) AS roi, count(*) AS films
FROM movies WHERE decennie IS NOT NULL AND budget_tmdb > 0 AND revenue_tmdb > 0 AND NOT isnan(budget_tmdb) AND NOT isnan(revenue_tmdb)
GROUP BY decennie ORDER BY decennie
