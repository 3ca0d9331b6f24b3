SELECT user_id, customer_id, registered_date
FROM users
WHERE is_deleted = FALSE
GROUP BY user_id, customer_id, registered_date
