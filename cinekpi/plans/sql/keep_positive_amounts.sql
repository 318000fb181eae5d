SELECT movie_id, budget_tmdb, revenue_tmdb FROM movies WHERE budget_tmdb > 0 AND revenue_tmdb > 0 AND NOT isnan(budget_tmdb) AND NOT isnan(revenue_tmdb)
