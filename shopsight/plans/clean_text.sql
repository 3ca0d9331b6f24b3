SELECT product_id, product_name, {clean:product_name} AS clean FROM {catalog_prepare}
