-- Edge white space: space, tab, line feed, carriage return, vertical tab, form
-- feed, U+001C to U+001F, U+0085, no-break space, ogham mark, U+2000 to U+200A,
-- line and paragraph separators, narrow no-break, medium mathematical and
-- ideographic space.
WITH mentions AS (
  SELECT decennie, unnest(string_split(genres_final, ',')) AS genres_final FROM movies WHERE genres_final IS NOT NULL
), formed AS (
  SELECT decennie, genres_final, lower(trim(genres_final, chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) || chr(28) || chr(29) || chr(30) || chr(31) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) AS normal_form FROM mentions
), ranked AS (
  SELECT normal_form, genres_final AS main, row_number() OVER (PARTITION BY normal_form ORDER BY count(*) DESC, genres_final) AS place
  FROM formed GROUP BY normal_form, genres_final
), forms AS (
  SELECT decennie, normal_form, count(*) AS nb_films, count(DISTINCT genres_final) AS raw_labels,
    count(*) FILTER (genres_final <> main) AS variant_mentions
  FROM formed JOIN ranked USING (normal_form) WHERE place = 1 AND decennie IS NOT NULL GROUP BY decennie, normal_form
), totals AS (SELECT decennie, sum(nb_films) AS total_decennie FROM forms GROUP BY decennie)
SELECT decennie, normal_form, nb_films, total_decennie,
  100 * CAST(nb_films AS DOUBLE) / total_decennie AS pourcentage, raw_labels, variant_mentions
FROM forms JOIN totals USING (decennie)
