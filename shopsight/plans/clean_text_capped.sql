SELECT product_id, product_name, {clean32:product_name} AS clean FROM {catalog_prepare}
