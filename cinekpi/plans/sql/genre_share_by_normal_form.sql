-- Edge white space: space, tab, line feed, carriage return, vertical tab, form
-- feed, U+001C to U+001F, U+0085, no-break space, ogham mark, U+2000 to U+200A,
-- line and paragraph separators, narrow no-break, medium mathematical and
-- ideographic space.
WITH mentions AS (
  SELECT unnest(coalesce(string_split(genres_final, ','), [NULL::VARCHAR])) AS genres_final
  FROM movies
), counts AS (SELECT genres_final, count(*) AS c FROM mentions WHERE genres_final IS NOT NULL GROUP BY genres_final),
forms AS (
  SELECT lower(trim(genres_final, chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) || chr(28) || chr(29) || chr(30) || chr(31) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) AS normal_form, count(*) AS labels, sum(c) AS mentions
  FROM counts GROUP BY 1
)
SELECT normal_form, labels, mentions, CAST(mentions AS DOUBLE) * 100 / (SELECT sum(mentions) FROM forms) AS proportion
FROM forms ORDER BY proportion DESC, normal_form
