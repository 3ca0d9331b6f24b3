WITH texts AS (
  SELECT DISTINCT search FROM (SELECT search FROM menu_searches UNION ALL SELECT search FROM nested_searches)
  WHERE search IS NOT NULL
), toks AS (
  SELECT search, unnest(list_filter(string_split_regex(search, '[ \t\n\r\x0B\f]+'), lambda t: t <> '')) AS word FROM texts
), unit_words AS (
  SELECT word, list_transform(vector, lambda x: x / nrm) AS u
  FROM (SELECT word, vector, sqrt(list_sum(list_transform(vector, lambda y: y * y))) AS nrm FROM {subword_vectors})
  WHERE nrm > 0
), dims AS (
  SELECT t.search, d.j, avg(w.u[d.j]) AS val
  FROM toks t JOIN unit_words w ON t.word = w.word, range(1, 17) d(j)
  GROUP BY t.search, d.j
)
SELECT t.search,
       coalesce((SELECT list(val ORDER BY j) FROM dims WHERE dims.search = t.search),
                [0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0]) AS vector
FROM texts t
