WITH f AS (SELECT * FROM plan_snapshots WHERE slot_id <> ''
           QUALIFY row_number() OVER (PARTITION BY snapshot_date, slot_id ORDER BY _pos) = 1),
d AS (SELECT snapshot_date, slot_id, build_qtr, product,
    CASE WHEN regexp_full_match('20' || substring(build_qtr, 3, 2), '[0-9]+') THEN CAST('20' || substring(build_qtr, 3, 2) AS INTEGER) END AS build_year,
    CASE WHEN regexp_full_match(substring(build_qtr, 6, 1), '[0-9]') THEN CAST(substring(build_qtr, 6, 1) AS INTEGER) ELSE 0 END AS build_quarter
  FROM f),
i AS (SELECT *, CASE WHEN build_quarter BETWEEN 1 AND 4 THEN build_year * 4 + build_quarter END AS idx FROM d)
SELECT snapshot_date, slot_id, build_qtr, build_year, build_quarter, product,
  CAST(idx - lag(idx) OVER (PARTITION BY slot_id ORDER BY snapshot_date) AS INTEGER) AS shift
FROM i
