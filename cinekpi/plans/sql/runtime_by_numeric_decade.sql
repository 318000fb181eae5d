WITH numbered AS (SELECT CASE WHEN regexp_full_match(trim(decennie), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(decennie) AS DOUBLE) END AS decennie_num, CASE WHEN isnan(runtime_final) THEN NULL ELSE runtime_final END AS rt FROM movies)
SELECT decennie_num, avg(rt) AS runtime_final, count(*) AS rows
FROM numbered WHERE decennie_num IS NOT NULL
GROUP BY decennie_num ORDER BY decennie_num
