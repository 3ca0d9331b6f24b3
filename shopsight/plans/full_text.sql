SELECT product_id, category || ' ' || product_name AS full_text FROM {catalog_prepare}
