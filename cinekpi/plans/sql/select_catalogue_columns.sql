SELECT decennie, runtime_final, genres_final, budget_tmdb, revenue_tmdb FROM movies
