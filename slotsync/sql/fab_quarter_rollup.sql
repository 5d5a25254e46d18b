SELECT 'fab_quarter' AS level, fab_name, build_qtr, count(*) AS slots, count(*) FILTER (WHERE revenue = 'Y') AS revenue_slots
FROM refreshed GROUP BY fab_name, build_qtr
UNION ALL
SELECT 'fab', fab_name, NULL, count(*), count(*) FILTER (WHERE revenue = 'Y') FROM refreshed GROUP BY fab_name
UNION ALL
SELECT 'total', NULL, NULL, count(*), count(*) FILTER (WHERE revenue = 'Y') FROM refreshed
