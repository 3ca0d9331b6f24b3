SELECT 'product_id' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(product_id) AS n_non_null FROM {catalog_scan}
UNION ALL
SELECT 'product_name', 'string', count(*), count(product_name) FROM {catalog_scan}
UNION ALL
SELECT 'category', 'string', count(*), count(category) FROM {catalog_scan}
UNION ALL
SELECT 'country_id', 'bigint', count(*), count(country_id) FROM {catalog_scan}
