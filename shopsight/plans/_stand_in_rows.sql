WITH rows AS (
  SELECT product_id, numeric_id, product_name, category, {clean:product_name} AS text FROM {catalog_prepare}
), texts AS (
  SELECT DISTINCT text FROM rows
), toks AS (
  SELECT text, unnest(list_filter(string_split_regex(text, '[ \t\n\r\x0B\f]+'), lambda t: t <> '')) AS word
  FROM texts
), dims AS (
  SELECT t.text, d.j, avg(w.u[d.j]) AS v
  FROM toks t JOIN {_unit_stand_in} w ON t.word = w.word, range(1, 17) d(j)
  GROUP BY t.text, d.j
), vecs AS (
  SELECT text, list(v ORDER BY j) AS vector FROM dims GROUP BY text
)
SELECT r.product_id, r.numeric_id, r.product_name, r.category, r.text,
       coalesce(v.vector, [0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0]) AS vector
FROM rows r LEFT JOIN vecs v ON r.text = v.text
