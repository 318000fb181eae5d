SELECT movie_id,
       CASE WHEN budget_tmdb = 0 OR isnan(budget_tmdb) OR isnan(revenue_tmdb) THEN NULL
            ELSE (revenue_tmdb - budget_tmdb) / budget_tmdb END AS roi
FROM movies
