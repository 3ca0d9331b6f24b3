SELECT product_id, product_name, category, country_id FROM products WHERE country_id = 1
