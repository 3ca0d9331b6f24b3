SELECT clean, count(DISTINCT numeric_id) AS n_products, count(*) AS n_rows
FROM (SELECT numeric_id, {clean:product_name} AS clean FROM {catalog_prepare})
WHERE clean <> '' AND numeric_id IS NOT NULL
GROUP BY clean
HAVING count(DISTINCT numeric_id) >= 2
