SELECT * FROM funnel
WHERE tribe = 'Groceries'
  AND date BETWEEN {start} AND {end}
  AND user_id IS NOT NULL AND user_id NOT IN ('0', 'NOT_SET', 'not_yet')
  AND (shop_list_dummy > 0 OR shop_details_dummy > 0 OR product_clicked_dummy > 0
       OR product_choice_opened_dummy > 0 OR add_to_cart_dummy > 0 OR cart_clicked_dummy > 0
       OR checkout_loaded_dummy > 0 OR transaction_dummy > 0)
