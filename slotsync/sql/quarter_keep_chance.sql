WITH f AS (SELECT *, CAST('20' || substring(build_qtr, 3, 2) AS INTEGER) * 4 + CAST(substring(build_qtr, 6, 1) AS INTEGER) AS idx
  FROM (SELECT * FROM plan_snapshots WHERE slot_id <> '' QUALIFY row_number() OVER (PARTITION BY snapshot_date, slot_id ORDER BY _pos) = 1) x
  WHERE regexp_full_match(substring(build_qtr, 3, 2), '[0-9]{0,2}') AND regexp_full_match(substring(build_qtr, 6, 1), '[1-4]')),
a AS (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY slot_id ORDER BY snapshot_date) = 1),
s AS (SELECT a.slot_id, a.product, a.snapshot_date AS started, min(CASE WHEN f.idx > a.idx THEN f.snapshot_date END) AS slip, max(f.snapshot_date) AS ended
  FROM a JOIN f ON a.slot_id = f.slot_id GROUP BY ALL),
d AS (SELECT product, date_diff('day', started, COALESCE(slip, ended)) AS days, slip IS NOT NULL AS slipped FROM s),
t AS (SELECT DISTINCT product, days FROM d WHERE slipped),
c AS (SELECT t.product, t.days, count(*) AS at_risk, count(*) FILTER (WHERE d.slipped AND d.days = t.days) AS slipped
  FROM t JOIN d ON t.product IS NOT DISTINCT FROM d.product AND d.days >= t.days GROUP BY ALL)
SELECT c.product, CAST(c.days AS INTEGER) AS days, c.at_risk, c.slipped, product(1 - e.slipped / e.at_risk) AS keep_chance
FROM c JOIN c e ON c.product IS NOT DISTINCT FROM e.product AND e.days <= c.days GROUP BY ALL
