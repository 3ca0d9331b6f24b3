SELECT n.probe_id, n.rank, n.product_id, n.distance, i.product_name, i.category
FROM {nearest_items} n
JOIN {_stand_in_indexed} i ON i.numeric_id = n.product_id
