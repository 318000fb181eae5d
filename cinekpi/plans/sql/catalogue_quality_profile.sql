SELECT * FROM (
SELECT 'movie_id' AS column_name, count(*) FILTER (WHERE movie_id IS NULL) AS null_rows, CAST(0 AS BIGINT) AS nan_rows, count(*) FILTER (WHERE movie_id = 0) AS zero_rows, count(*) FILTER (WHERE movie_id < 0) AS negative_rows, count(DISTINCT movie_id) AS distinct_values FROM movies
UNION ALL
SELECT 'title' AS column_name, count(*) FILTER (WHERE title IS NULL) AS null_rows, CAST(0 AS BIGINT) AS nan_rows, CAST(NULL AS BIGINT) AS zero_rows, CAST(NULL AS BIGINT) AS negative_rows, count(DISTINCT title) AS distinct_values FROM movies
UNION ALL
SELECT 'decennie' AS column_name, count(*) FILTER (WHERE decennie IS NULL) AS null_rows, CAST(0 AS BIGINT) AS nan_rows, CAST(NULL AS BIGINT) AS zero_rows, CAST(NULL AS BIGINT) AS negative_rows, count(DISTINCT decennie) AS distinct_values FROM movies
UNION ALL
SELECT 'runtime_final' AS column_name, count(*) FILTER (WHERE runtime_final IS NULL) AS null_rows, CAST(count(*) FILTER (WHERE isnan(runtime_final)) AS BIGINT) AS nan_rows, count(*) FILTER (WHERE runtime_final = 0) AS zero_rows, count(*) FILTER (WHERE runtime_final < 0) AS negative_rows, count(DISTINCT runtime_final) AS distinct_values FROM movies
UNION ALL
SELECT 'genres_final' AS column_name, count(*) FILTER (WHERE genres_final IS NULL) AS null_rows, CAST(0 AS BIGINT) AS nan_rows, CAST(NULL AS BIGINT) AS zero_rows, CAST(NULL AS BIGINT) AS negative_rows, count(DISTINCT genres_final) AS distinct_values FROM movies
UNION ALL
SELECT 'budget_tmdb' AS column_name, count(*) FILTER (WHERE budget_tmdb IS NULL) AS null_rows, CAST(count(*) FILTER (WHERE isnan(budget_tmdb)) AS BIGINT) AS nan_rows, count(*) FILTER (WHERE budget_tmdb = 0) AS zero_rows, count(*) FILTER (WHERE budget_tmdb < 0) AS negative_rows, count(DISTINCT budget_tmdb) AS distinct_values FROM movies
UNION ALL
SELECT 'revenue_tmdb' AS column_name, count(*) FILTER (WHERE revenue_tmdb IS NULL) AS null_rows, CAST(count(*) FILTER (WHERE isnan(revenue_tmdb)) AS BIGINT) AS nan_rows, count(*) FILTER (WHERE revenue_tmdb = 0) AS zero_rows, count(*) FILTER (WHERE revenue_tmdb < 0) AS negative_rows, count(DISTINCT revenue_tmdb) AS distinct_values FROM movies
UNION ALL
SELECT 'loaded_at' AS column_name, count(*) FILTER (WHERE loaded_at IS NULL) AS null_rows, CAST(0 AS BIGINT) AS nan_rows, CAST(NULL AS BIGINT) AS zero_rows, CAST(NULL AS BIGINT) AS negative_rows, count(DISTINCT loaded_at) AS distinct_values FROM movies
) ORDER BY column_name
