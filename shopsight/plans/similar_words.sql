SELECT word, CAST(rank AS INTEGER) AS rank, neighbor, cosine
FROM (
  SELECT a.word, b.word AS neighbor, list_cosine_similarity(CAST(a.vector AS DOUBLE[]), CAST(b.vector AS DOUBLE[])) AS cosine,
         row_number() OVER (PARTITION BY a.word
                            ORDER BY round(list_cosine_similarity(CAST(a.vector AS DOUBLE[]), CAST(b.vector AS DOUBLE[])), 6) DESC, b.word) AS rank
  FROM {stand_in_word_vectors} a, {stand_in_word_vectors} b
  WHERE a.word <> b.word
)
WHERE rank <= 10
