SELECT user_id,
       max(CASE WHEN nro_order_confirmed_market > 0 OR nro_order_confirmed_pharmacy > 0
                  OR nro_order_confirmed_drinks > 0 OR nro_order_confirmed_pets > 0
                  OR nro_order_confirmed_shops > 0 OR nro_order_confirmed_flowers > 0
                  OR nro_order_confirmed_kiosks > 0 THEN 1 ELSE 0 END) AS had_qc,
       max(CASE WHEN nro_order_confirmed_market > 0 THEN 1 ELSE 0 END) AS had_market
FROM {past_orders}
GROUP BY user_id
