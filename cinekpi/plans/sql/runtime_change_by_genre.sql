WITH rows_with_genres AS (
  SELECT CASE WHEN regexp_full_match(trim(decennie), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(decennie) AS DOUBLE) END AS decade,
    runtime_final AS runtime, unnest(string_split(genres_final, ',')) AS genre
  FROM movies WHERE NOT isnan(runtime_final)
), mentions AS (
  SELECT * FROM rows_with_genres WHERE decade IS NOT NULL
), decades AS (
  SELECT decade, avg(runtime) AS m, count(*) AS n, lag(decade) OVER (ORDER BY decade) AS before FROM mentions GROUP BY decade
), genres AS (
  SELECT decade, genre, avg(runtime) AS r, count(*) / any_value(n) AS s FROM mentions JOIN decades USING (decade) GROUP BY decade, genre
), keys AS (
  SELECT d.decade, d.before, d.m - b.m AS change, (d.m + b.m) / 2 AS middle, g.genre
  FROM decades d JOIN decades b ON b.decade = d.before JOIN (SELECT DISTINCT decade, genre FROM genres) g ON g.decade IN (d.decade, d.before)
  GROUP BY ALL
), sides AS (
  SELECT k.*, coalesce(g.s, 0) AS s, coalesce(h.s, 0) AS s0, coalesce(g.r, h.r) AS r, coalesce(h.r, g.r) AS r0
  FROM keys k LEFT JOIN genres g ON g.decade = k.decade AND g.genre = k.genre
    LEFT JOIN genres h ON h.decade = k.before AND h.genre = k.genre
)
SELECT decade AS decennie_num, genre AS genres_final, (s - s0) * ((r + r0) / 2 - middle) AS mix_effect,
  (s + s0) / 2 * (r - r0) AS runtime_effect, change AS decade_change
FROM sides
