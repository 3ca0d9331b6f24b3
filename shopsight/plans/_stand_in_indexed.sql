SELECT numeric_id, text, product_name, product_id, category, vector
FROM {_stand_in_rows}
WHERE numeric_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY numeric_id ORDER BY text, product_name, product_id, category) = 1
  AND list_sum(list_transform(vector, lambda x: abs(x))) > 0
