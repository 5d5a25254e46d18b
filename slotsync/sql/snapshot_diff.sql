-- Parameters: $d_old, $d_new.
WITH o AS (SELECT * FROM plan_snapshots WHERE snapshot_date = DATE '$d_old' AND slot_id <> ''
           QUALIFY row_number() OVER (PARTITION BY slot_id ORDER BY _pos) = 1),
n AS (SELECT * FROM plan_snapshots WHERE snapshot_date = DATE '$d_new' AND slot_id <> ''
      QUALIFY row_number() OVER (PARTITION BY slot_id ORDER BY _pos) = 1),
j AS (
  SELECT COALESCE(o.slot_id, n.slot_id) AS slot_id, o.slot_id AS o_key, n.slot_id AS n_key, list_filter([
    CASE WHEN o.source_id IS DISTINCT FROM n.source_id THEN 'source_id' END,
    CASE WHEN o.build_qtr IS DISTINCT FROM n.build_qtr THEN 'build_qtr' END,
    CASE WHEN o.forecast_product IS DISTINCT FROM n.forecast_product THEN 'forecast_product' END,
    CASE WHEN o.fab_name IS DISTINCT FROM n.fab_name THEN 'fab_name' END,
    CASE WHEN o.machine_name IS DISTINCT FROM n.machine_name THEN 'machine_name' END,
    CASE WHEN o.product_family IS DISTINCT FROM n.product_family THEN 'product_family' END,
    CASE WHEN o.product IS DISTINCT FROM n.product THEN 'product' END,
    CASE WHEN o.build_complete IS DISTINCT FROM n.build_complete THEN 'build_complete' END,
    CASE WHEN o.status IS DISTINCT FROM n.status THEN 'status' END,
    CASE WHEN o.opt_resource IS DISTINCT FROM n.opt_resource THEN 'opt_resource' END,
    CASE WHEN o.int_resource IS DISTINCT FROM n.int_resource THEN 'int_resource' END,
    CASE WHEN o.assy_resource IS DISTINCT FROM n.assy_resource THEN 'assy_resource' END,
    CASE WHEN o.room IS DISTINCT FROM n.room THEN 'room' END,
    CASE WHEN o.oh_pd IS DISTINCT FROM n.oh_pd THEN 'oh_pd' END,
    CASE WHEN o.flex_pd IS DISTINCT FROM n.flex_pd THEN 'flex_pd' END,
    CASE WHEN o.gripper_pd IS DISTINCT FROM n.gripper_pd THEN 'gripper_pd' END,
    CASE WHEN o.chamber_pd IS DISTINCT FROM n.chamber_pd THEN 'chamber_pd' END,
    CASE WHEN o.opt_start IS DISTINCT FROM n.opt_start THEN 'opt_start' END,
    CASE WHEN o.opt_wd IS DISTINCT FROM n.opt_wd THEN 'opt_wd' END,
    CASE WHEN o.opt_end IS DISTINCT FROM n.opt_end THEN 'opt_end' END,
    CASE WHEN o.assy_start IS DISTINCT FROM n.assy_start THEN 'assy_start' END,
    CASE WHEN o.assy_wd IS DISTINCT FROM n.assy_wd THEN 'assy_wd' END,
    CASE WHEN o.assy_end IS DISTINCT FROM n.assy_end THEN 'assy_end' END,
    CASE WHEN o.debug_start IS DISTINCT FROM n.debug_start THEN 'debug_start' END,
    CASE WHEN o.debug_wd IS DISTINCT FROM n.debug_wd THEN 'debug_wd' END,
    CASE WHEN o.debug_end IS DISTINCT FROM n.debug_end THEN 'debug_end' END,
    CASE WHEN o.int_start IS DISTINCT FROM n.int_start THEN 'int_start' END,
    CASE WHEN o.int_wd IS DISTINCT FROM n.int_wd THEN 'int_wd' END,
    CASE WHEN o.int_end IS DISTINCT FROM n.int_end THEN 'int_end' END,
    CASE WHEN o.pack_start IS DISTINCT FROM n.pack_start THEN 'pack_start' END,
    CASE WHEN o.pack_wd IS DISTINCT FROM n.pack_wd THEN 'pack_wd' END,
    CASE WHEN o.pack_end IS DISTINCT FROM n.pack_end THEN 'pack_end' END,
    CASE WHEN o.pack_needed IS DISTINCT FROM n.pack_needed THEN 'pack_needed' END,
    CASE WHEN o.mfg_commit_date IS DISTINCT FROM n.mfg_commit_date THEN 'mfg_commit_date' END,
    CASE WHEN o.ship_qtr IS DISTINCT FROM n.ship_qtr THEN 'ship_qtr' END,
    CASE WHEN o.revenue IS DISTINCT FROM n.revenue THEN 'revenue' END], lambda x: x IS NOT NULL) AS cols
  FROM o FULL OUTER JOIN n ON o.slot_id = n.slot_id
)
SELECT slot_id,
  CASE WHEN o_key IS NULL THEN 'added' WHEN n_key IS NULL THEN 'removed'
       WHEN len(cols) > 0 THEN 'changed' ELSE 'same' END AS change_type,
  CASE WHEN o_key IS NOT NULL AND n_key IS NOT NULL THEN cols END AS changed_columns
FROM j
