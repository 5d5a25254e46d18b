SELECT * EXCLUDE (as_of) FROM plan_snapshots
WHERE snapshot_date = (SELECT max(snapshot_date) FROM plan_snapshots WHERE snapshot_date <= DATE '$as_of')
