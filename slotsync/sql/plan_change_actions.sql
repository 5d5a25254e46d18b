SELECT slot_id, _pos, action,
  CASE action WHEN 'kept' THEN 0 WHEN 'inserted' THEN NULL ELSE
    CAST((source_id IS DISTINCT FROM old_source_id) AS INTEGER) + CAST((build_qtr IS DISTINCT FROM old_build_qtr) AS INTEGER)
    + CAST((forecast_product IS DISTINCT FROM old_forecast_product) AS INTEGER)
    + CAST((fab_name IS DISTINCT FROM old_fab_name) AS INTEGER)
    + CAST((product_family IS DISTINCT FROM old_product_family) AS INTEGER)
    + CAST((product IS DISTINCT FROM old_product) AS INTEGER)
    + CAST((build_complete IS DISTINCT FROM old_build_complete) AS INTEGER)
    + CAST((mfg_commit_date IS DISTINCT FROM old_mfg_commit_date) AS INTEGER)
    + CAST((ship_qtr IS DISTINCT FROM old_ship_qtr) AS INTEGER)
    + CAST((revenue IS DISTINCT FROM old_revenue) AS INTEGER) END AS changed_columns
FROM actions
