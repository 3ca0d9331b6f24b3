SELECT CAST(m.searched_at AS DATE) AS date, m.visitor_id, m.visit_id, m.platform, m.user_id, m.shop_id,
       lower(p.business_name) AS vertical, m.search
FROM menu_searches m
LEFT JOIN partner_snapshots p
  ON m.shop_id = p.shop_id AND CAST(m.searched_at AS DATE) = p.date
WHERE CAST(m.searched_at AS DATE) BETWEEN {start} AND {end}
