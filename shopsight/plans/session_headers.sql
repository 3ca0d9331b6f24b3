SELECT visitor_id, visit_id, platform, date, max(country) AS country
FROM (
  SELECT visitor_id, visit_id,
         CASE export_id WHEN '500100001' THEN 'Android' WHEN '500100002' THEN 'iOS'
                        WHEN '500100003' THEN 'Web Desktop' WHEN '500100004' THEN 'Web Mobile' END AS platform,
         date, country
  FROM sessions
  WHERE date BETWEEN {start} AND {end}
)
GROUP BY visitor_id, visit_id, platform, date
