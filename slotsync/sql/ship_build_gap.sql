WITH d AS (
  SELECT product,
    CASE WHEN regexp_full_match('20' || substring(build_qtr, 3, 2), '[0-9]+') THEN CAST('20' || substring(build_qtr, 3, 2) AS INTEGER) END AS by_,
    CASE WHEN regexp_full_match(substring(build_qtr, 6, 1), '[0-9]') THEN CAST(substring(build_qtr, 6, 1) AS INTEGER) ELSE 0 END AS bq,
    CASE WHEN regexp_full_match('20' || substring(ship_qtr, 3, 2), '[0-9]+') THEN CAST('20' || substring(ship_qtr, 3, 2) AS INTEGER) END AS sy,
    CASE WHEN regexp_full_match(substring(ship_qtr, 6, 1), '[0-9]') THEN CAST(substring(ship_qtr, 6, 1) AS INTEGER) ELSE 0 END AS sq
  FROM refreshed)
SELECT product, CASE WHEN bq BETWEEN 1 AND 4 AND sq BETWEEN 1 AND 4 THEN CAST((sy * 4 + sq) - (by_ * 4 + bq) AS INTEGER) END AS gap,
  count(*) AS slots
FROM d GROUP BY ALL
