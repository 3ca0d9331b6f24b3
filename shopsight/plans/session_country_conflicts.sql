SELECT visitor_id, visit_id, platform, date,
       CAST(count(DISTINCT country) AS INTEGER) AS n_countries,
       list_sort(list(DISTINCT country) FILTER (WHERE country IS NOT NULL)) AS countries
FROM sessions
WHERE date BETWEEN {start} AND {end}
GROUP BY visitor_id, visit_id, platform, date
HAVING count(DISTINCT country) >= 2
