SELECT DISTINCT user_id, ordered_at, business_type_id, order_id,
       nro_order_confirmed_market, nro_order_confirmed_pharmacy, nro_order_confirmed_drinks,
       nro_order_confirmed_pets, nro_order_confirmed_shops, nro_order_confirmed_flowers,
       nro_order_confirmed_kiosks
FROM customer_orders
WHERE business_type_id NOT IN (1, 7, 13, 11, 9, 0, 10)
  AND date < {start}
