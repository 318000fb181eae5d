SELECT decennie, avg(CASE WHEN isnan(runtime_final) THEN NULL ELSE runtime_final END) AS runtime_final
FROM movies WHERE decennie IS NOT NULL
GROUP BY decennie ORDER BY decennie
