SELECT probe_id, CAST(rank AS INTEGER) AS rank, product_id, distance
FROM (
  SELECT a.numeric_id AS probe_id, b.numeric_id AS product_id,
         sqrt(greatest(0.0, 2.0 - 2.0 * list_cosine_similarity(a.vector, b.vector))) AS distance,
         row_number() OVER (PARTITION BY a.numeric_id
                            ORDER BY round(sqrt(greatest(0.0, 2.0 - 2.0 * list_cosine_similarity(a.vector, b.vector))), 6),
                                     b.numeric_id) AS rank
  FROM {_stand_in_indexed} a, {_stand_in_indexed} b
)
WHERE rank <= 10
