SELECT coalesce(w.user_id, p.user_id) AS user_id,
       coalesce(w.has_food, 0) AS has_food, coalesce(w.has_qc, 0) AS has_qc,
       coalesce(p.had_qc, 0) AS had_qc, coalesce(p.had_market, 0) AS had_market
FROM {order_flags} w
FULL OUTER JOIN {past_order_flags} p ON w.user_id = p.user_id
