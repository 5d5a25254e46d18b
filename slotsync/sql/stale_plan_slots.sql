SELECT slot_id, _pos, build_qtr, mfg_commit_date, revenue,
  COALESCE(revenue = 'Y' AND NOT COALESCE(year(mfg_commit_date) = $cy AND quarter(mfg_commit_date) = $cq, false), false)
    AS stale_revenue
FROM actions WHERE action = 'kept'
