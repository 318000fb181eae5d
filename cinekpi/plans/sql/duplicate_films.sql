WITH films AS (
  SELECT DISTINCT trim(regexp_replace(lower(title), '[ \t\n\r]+', ' ', 'g')) AS title_form,
    CASE WHEN regexp_full_match(trim(decennie), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(decennie) AS DOUBLE) END AS decennie_num, movie_id
  FROM movies
), counted AS (
  SELECT *, count(*) OVER (PARTITION BY title_form, decennie_num) AS films
  FROM films WHERE title_form <> '' AND decennie_num IS NOT NULL
)
SELECT title_form, decennie_num, movie_id, films FROM counted WHERE films > 1
