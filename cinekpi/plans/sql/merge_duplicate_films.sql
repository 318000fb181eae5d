WITH RECURSIVE entries AS (
  SELECT DISTINCT movie_id, trim(regexp_replace(lower(title), '[ \t\n\r]+', ' ', 'g')) AS title, runtime_final AS runtime,
    CASE WHEN regexp_full_match(trim(decennie), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(decennie) AS DOUBLE) END AS decade
  FROM movies WHERE runtime_final > 0 AND NOT isnan(runtime_final)
), links AS (
  SELECT DISTINCT a.movie_id, b.movie_id AS other FROM entries a JOIN entries b USING (title, runtime, decade)
  WHERE title <> '' AND a.movie_id <> b.movie_id
), reached AS (
  SELECT movie_id, movie_id AS other FROM links
  UNION
  SELECT r.movie_id, l.other FROM reached r JOIN links l ON l.movie_id = r.other
), films AS (
  SELECT movie_id, coalesce(min(other), movie_id) AS main_id
  FROM (SELECT DISTINCT movie_id FROM movies) LEFT JOIN reached USING (movie_id) GROUP BY movie_id
)
SELECT movie_id, main_id, count(*) OVER (PARTITION BY main_id) AS ids FROM films
