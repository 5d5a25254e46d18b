SELECT slot_id, _pos, CAST(revision AS INTEGER) AS revision,
  CASE WHEN revision = 1 THEN NULL ELSE list_filter([
    CASE WHEN source_id IS DISTINCT FROM p_source_id THEN 'source_id' END,
    CASE WHEN division IS DISTINCT FROM p_division THEN 'division' END,
    CASE WHEN plan_product_type IS DISTINCT FROM p_plan_product_type THEN 'plan_product_type' END,
    CASE WHEN build_product IS DISTINCT FROM p_build_product THEN 'build_product' END,
    CASE WHEN build_complete IS DISTINCT FROM p_build_complete THEN 'build_complete' END,
    CASE WHEN build_qtr IS DISTINCT FROM p_build_qtr THEN 'build_qtr' END,
    CASE WHEN ship_qtr IS DISTINCT FROM p_ship_qtr THEN 'ship_qtr' END,
    CASE WHEN mfg_commit_date IS DISTINCT FROM p_mfg_commit_date THEN 'mfg_commit_date' END,
    CASE WHEN forecast_product IS DISTINCT FROM p_forecast_product THEN 'forecast_product' END,
    CASE WHEN fab_name IS DISTINCT FROM p_fab_name THEN 'fab_name' END,
    CASE WHEN product_family IS DISTINCT FROM p_product_family THEN 'product_family' END], lambda x: x IS NOT NULL) END AS changed_fields
FROM (SELECT *, row_number() OVER w AS revision, lag(source_id) OVER w AS p_source_id, lag(division) OVER w AS p_division, lag(plan_product_type) OVER w AS p_plan_product_type, lag(build_product) OVER w AS p_build_product, lag(build_complete) OVER w AS p_build_complete, lag(build_qtr) OVER w AS p_build_qtr, lag(ship_qtr) OVER w AS p_ship_qtr, lag(mfg_commit_date) OVER w AS p_mfg_commit_date, lag(forecast_product) OVER w AS p_forecast_product, lag(fab_name) OVER w AS p_fab_name, lag(product_family) OVER w AS p_product_family
      FROM slot_feed WHERE slot_id IS NOT NULL WINDOW w AS (PARTITION BY slot_id ORDER BY _pos)) f
