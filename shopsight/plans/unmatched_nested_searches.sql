SELECT n.date, n.platform, count(*) AS n_searches
FROM nested_searches n
WHERE n.search IS NOT NULL
  AND n.date BETWEEN {start} AND {end}
  AND NOT EXISTS (SELECT 1 FROM sessions h
                  WHERE h.visitor_id = n.visitor_id AND h.visit_id = n.visit_id
                    AND h.platform = n.platform AND h.date = n.date)
GROUP BY n.date, n.platform
