WITH dates AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev
               FROM (SELECT DISTINCT snapshot_date FROM plan_snapshots) x),
pairs AS (SELECT DISTINCT snapshot_date, slot_id FROM plan_snapshots WHERE slot_id <> '')
SELECT d.snapshot_date,
  (SELECT count(*) FROM plan_snapshots s WHERE s.snapshot_date = d.snapshot_date) AS rows,
  (SELECT count(*) FROM pairs p WHERE p.snapshot_date = d.snapshot_date) AS slots,
  CASE WHEN d.prev IS NOT NULL THEN (SELECT count(*) FROM pairs p WHERE p.snapshot_date = d.prev
    AND p.slot_id NOT IN (SELECT slot_id FROM pairs c WHERE c.snapshot_date = d.snapshot_date)) END AS missing_from_previous,
  CASE WHEN d.prev IS NOT NULL THEN (SELECT count(*) FROM pairs c WHERE c.snapshot_date = d.snapshot_date
    AND c.slot_id NOT IN (SELECT slot_id FROM pairs p WHERE p.snapshot_date = d.prev)) END AS new_vs_previous,
  (SELECT count(*) FROM plan_snapshots s WHERE s.snapshot_date = d.snapshot_date
    AND (s.as_of IS NULL OR s.as_of <> strftime(s.snapshot_date, '%Y-%m-%d'))) AS stamp_mismatch
FROM dates d
