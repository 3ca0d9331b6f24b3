SELECT {clean:product_name} AS text FROM {catalog_prepare}
