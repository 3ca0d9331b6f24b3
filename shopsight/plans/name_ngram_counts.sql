WITH rows AS (
  SELECT row_number() OVER () AS rid,
         list_filter(string_split_regex(clean, '[ \t\n\r\x0B\f]+'), lambda t: t <> '') AS toks
  FROM {clean_text}
), grams AS (
  SELECT rid, n, array_to_string(toks[i : i + n - 1], ' ') AS ngram
  FROM rows, (SELECT unnest([1, 2, 3]) AS n) ns, LATERAL (SELECT unnest(range(1, len(toks) - n + 2)) AS i)
)
SELECT ngram, CAST(n AS INTEGER) AS n, count(*) AS n_occurrences, count(DISTINCT rid) AS n_rows
FROM grams
GROUP BY ngram, n
