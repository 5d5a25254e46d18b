SELECT build_qtr, count(*) AS slots, count(*) FILTER (WHERE build_complete = 'YES') AS complete,
  count(*) FILTER (WHERE build_complete = 'NO') AS incomplete,
  count(*) FILTER (WHERE build_complete IS NULL OR build_complete NOT IN ('YES', 'NO')) AS other,
  CAST(count(*) FILTER (WHERE build_complete = 'YES') AS DOUBLE) / count(*) AS complete_share
FROM refreshed GROUP BY build_qtr
