SELECT decennie, CASE WHEN regexp_full_match(trim(decennie), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(decennie) AS DOUBLE) END AS decennie_num, count(*) AS rows
FROM movies WHERE decennie IS NOT NULL GROUP BY decennie ORDER BY decennie
