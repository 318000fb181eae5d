SELECT decennie, count(*) AS rows, CASE WHEN regexp_full_match(trim(decennie), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(decennie) AS DOUBLE) END AS decennie_num
FROM movies WHERE decennie IS NOT NULL AND NOT regexp_full_match(decennie, '[0-9]{4}')
GROUP BY decennie ORDER BY decennie
