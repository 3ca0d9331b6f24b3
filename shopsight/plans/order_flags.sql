SELECT user_id,
       max(CASE WHEN nro_order_confirmed_restaurant > 0 OR nro_order_confirmed_coffee > 0 THEN 1 ELSE 0 END) AS has_food,
       max(CASE WHEN nro_order_confirmed_market > 0 OR nro_order_confirmed_pharmacy > 0
                  OR nro_order_confirmed_drinks > 0 OR nro_order_confirmed_pets > 0
                  OR nro_order_confirmed_shops > 0 OR nro_order_confirmed_flowers > 0
                  OR nro_order_confirmed_kiosks > 0 THEN 1 ELSE 0 END) AS has_qc
FROM {window_orders}
GROUP BY user_id
