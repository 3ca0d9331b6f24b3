SELECT product_id, product_name, {fold:product_name} AS folded FROM {catalog_prepare}
