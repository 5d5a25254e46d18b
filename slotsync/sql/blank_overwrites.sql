SELECT * FROM (
SELECT slot_id, 'source_id' AS column_name, old_source_id AS old_value, source_id AS new_value FROM actions
  WHERE action = 'updated' AND source_id IS DISTINCT FROM old_source_id
UNION ALL
SELECT slot_id, 'build_qtr' AS column_name, old_build_qtr AS old_value, build_qtr AS new_value FROM actions
  WHERE action = 'updated' AND build_qtr IS DISTINCT FROM old_build_qtr
UNION ALL
SELECT slot_id, 'forecast_product' AS column_name, old_forecast_product AS old_value, forecast_product AS new_value FROM actions
  WHERE action = 'updated' AND forecast_product IS DISTINCT FROM old_forecast_product
UNION ALL
SELECT slot_id, 'fab_name' AS column_name, old_fab_name AS old_value, fab_name AS new_value FROM actions
  WHERE action = 'updated' AND fab_name IS DISTINCT FROM old_fab_name
UNION ALL
SELECT slot_id, 'product_family' AS column_name, old_product_family AS old_value, product_family AS new_value FROM actions
  WHERE action = 'updated' AND product_family IS DISTINCT FROM old_product_family
UNION ALL
SELECT slot_id, 'product' AS column_name, old_product AS old_value, product AS new_value FROM actions
  WHERE action = 'updated' AND product IS DISTINCT FROM old_product
UNION ALL
SELECT slot_id, 'build_complete' AS column_name, old_build_complete AS old_value, build_complete AS new_value FROM actions
  WHERE action = 'updated' AND build_complete IS DISTINCT FROM old_build_complete
UNION ALL
SELECT slot_id, 'mfg_commit_date' AS column_name, strftime(old_mfg_commit_date, '%Y-%m-%d %H:%M:%S') AS old_value, strftime(mfg_commit_date, '%Y-%m-%d %H:%M:%S') AS new_value FROM actions
  WHERE action = 'updated' AND mfg_commit_date IS DISTINCT FROM old_mfg_commit_date
UNION ALL
SELECT slot_id, 'ship_qtr' AS column_name, old_ship_qtr AS old_value, ship_qtr AS new_value FROM actions
  WHERE action = 'updated' AND ship_qtr IS DISTINCT FROM old_ship_qtr
UNION ALL
SELECT slot_id, 'revenue' AS column_name, old_revenue AS old_value, revenue AS new_value FROM actions
  WHERE action = 'updated' AND revenue IS DISTINCT FROM old_revenue
) c
WHERE (new_value IS NULL OR new_value = '') AND old_value IS NOT NULL AND old_value <> ''
