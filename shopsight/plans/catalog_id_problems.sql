SELECT product_id, numeric_id, product_name,
       CASE WHEN product_id IS NULL THEN 'missing'
            WHEN numeric_id IS NULL THEN 'not_numeric'
            ELSE 'repeated' END AS problem
FROM (
  SELECT s.product_id, p.numeric_id, s.product_name,
         count(*) OVER (PARTITION BY p.numeric_id) AS n_same
  FROM (SELECT *, regexp_replace(product_id, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g') AS t FROM {catalog_scan}) s
  CROSS JOIN LATERAL (
    SELECT CASE WHEN regexp_matches(s.t, '^[+-]?[0-9]+$') THEN TRY_CAST(s.t AS BIGINT) END AS numeric_id
  ) p
)
WHERE product_id IS NULL OR numeric_id IS NULL OR n_same >= 2
