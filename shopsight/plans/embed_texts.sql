SELECT product_id, numeric_id, text, vector FROM {_stand_in_rows}
