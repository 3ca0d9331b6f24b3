SELECT search, CAST(rank AS INTEGER) AS rank, product_id, distance
FROM (
  SELECT q.search, i.numeric_id AS product_id,
         sqrt(greatest(0.0, 2.0 - 2.0 * list_cosine_similarity(q.vector, CAST(i.vector AS DOUBLE[])))) AS distance,
         row_number() OVER (
           PARTITION BY q.search
           ORDER BY round(sqrt(greatest(0.0, 2.0 - 2.0 * list_cosine_similarity(q.vector, CAST(i.vector AS DOUBLE[])))), 6),
                    i.numeric_id) AS rank
  FROM {query_vectors} q, {_stand_in_indexed} i
  WHERE list_sum(list_transform(q.vector, lambda x: abs(x))) > 0
)
WHERE rank <= 10
