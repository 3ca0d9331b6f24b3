SELECT export_id, count(*) AS n_rows,
       count(DISTINCT (visitor_id, visit_id, platform, date)) AS n_sessions
FROM sessions
WHERE date BETWEEN {start} AND {end}
  AND (export_id IS NULL OR export_id NOT IN ('500100001', '500100002', '500100003', '500100004'))
GROUP BY export_id
