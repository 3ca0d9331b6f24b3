SELECT coalesce(product_id, '') AS product_id,
       CASE WHEN regexp_matches(t, '^[+-]?[0-9]+$') THEN TRY_CAST(t AS BIGINT) END AS numeric_id,
       coalesce(product_name, '') AS product_name,
       coalesce(category, '') AS category
FROM (
  SELECT *, regexp_replace(product_id, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g') AS t
  FROM {catalog_scan}
)
