WITH f AS (SELECT * FROM plan_snapshots WHERE slot_id <> ''
           QUALIFY row_number() OVER (PARTITION BY snapshot_date, slot_id ORDER BY _pos) = 1),
d AS (SELECT snapshot_date, slot_id, product,
    CASE WHEN regexp_full_match(substring(build_qtr, 6, 1), '[1-4]') AND regexp_full_match('20' || substring(build_qtr, 3, 2), '[0-9]+')
      THEN CAST('20' || substring(build_qtr, 3, 2) AS INTEGER) * 4 + CAST(substring(build_qtr, 6, 1) AS INTEGER) END AS idx
  FROM f),
h AS (SELECT snapshot_date, product, idx - lag(idx) OVER (PARTITION BY slot_id ORDER BY snapshot_date) AS shift FROM d)
SELECT snapshot_date, product, count(*) AS slots, count(*) FILTER (WHERE shift > 0) AS moved_later,
  count(*) FILTER (WHERE shift < 0) AS moved_earlier, count(*) FILTER (WHERE shift = 0) AS unchanged,
  avg(shift) AS mean_shift
FROM h WHERE shift IS NOT NULL GROUP BY snapshot_date, product
