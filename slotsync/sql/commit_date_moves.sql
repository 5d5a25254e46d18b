SELECT product, count(*) AS slots, count(*) FILTER (WHERE d > 0) AS later, count(*) FILTER (WHERE d < 0) AS earlier,
  count(*) FILTER (WHERE d = 0) AS same, avg(d) AS mean_days
FROM (SELECT product, date_diff('day', CAST(old_mfg_commit_date AS DATE), CAST(mfg_commit_date AS DATE)) AS d
      FROM actions WHERE action = 'updated' AND mfg_commit_date IS NOT NULL AND old_mfg_commit_date IS NOT NULL) m
GROUP BY product
