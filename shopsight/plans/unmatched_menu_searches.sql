SELECT m.shop_id, count(*) AS n_searches,
       min(CAST(m.searched_at AS DATE)) AS first_date, max(CAST(m.searched_at AS DATE)) AS last_date
FROM menu_searches m
WHERE CAST(m.searched_at AS DATE) BETWEEN {start} AND {end}
  AND NOT EXISTS (SELECT 1 FROM partner_snapshots p
                  WHERE p.shop_id = m.shop_id AND p.date = CAST(m.searched_at AS DATE))
GROUP BY m.shop_id
