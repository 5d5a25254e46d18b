WITH d AS (
  SELECT slot_id, build_qtr, mfg_commit_date,
    CASE WHEN regexp_full_match('20' || substring(build_qtr, 3, 2), '[0-9]+') THEN CAST('20' || substring(build_qtr, 3, 2) AS INTEGER) END AS y,
    CASE WHEN regexp_full_match(substring(build_qtr, 6, 1), '[0-9]') THEN CAST(substring(build_qtr, 6, 1) AS INTEGER) ELSE 0 END AS q
  FROM refreshed)
SELECT slot_id, build_qtr, mfg_commit_date,
  CAST(date_diff('day', CAST(mfg_commit_date AS DATE), make_date(y, (q - 1) * 3 + 1, 1)) AS INTEGER) AS days_early
FROM d WHERE y IS NOT NULL AND q BETWEEN 1 AND 4 AND CAST(mfg_commit_date AS DATE) < make_date(y, (q - 1) * 3 + 1, 1)
