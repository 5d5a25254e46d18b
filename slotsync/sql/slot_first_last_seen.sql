SELECT slot_id, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
  count(DISTINCT snapshot_date) AS snapshots,
  max(snapshot_date) = (SELECT max(snapshot_date) FROM plan_snapshots) AS in_latest
FROM plan_snapshots WHERE slot_id <> '' GROUP BY slot_id
