-- The refresh written as plain SQL over the tables, used to check the Spark
-- jobs. Parameters: $cy, $cq (calendar year and quarter of the run date),
-- $ey, $eq (the horizon's last quarter).
renamed AS (
  SELECT * REPLACE (CASE build_product WHEN 'AOI FINE HT' THEN 'LUMINA HP' WHEN 'AOI FINE' THEN 'LUMINA HS'
                      WHEN 'LUMINA HT' THEN 'LUMINA HP' ELSE build_product END AS build_product)
  FROM slot_feed WHERE division = 'PCB' AND plan_product_type = 'Tool'
),
scoped AS (
  SELECT _pos, slot_id, source_id, division, plan_product_type, build_product,
    CASE WHEN n = 1 THEN 'YES' WHEN n = 0 THEN 'NO' ELSE build_complete END AS build_complete,
    build_qtr, ship_qtr, mfg_commit_date, forecast_product, fab_name, product_family, changed_at, remarks
  FROM (SELECT *, CASE WHEN regexp_full_match(build_complete, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                       THEN TRY_CAST(trim(build_complete, E' \t\n\r\f\v') AS DOUBLE) END AS n FROM renamed) r
  WHERE build_product IS NULL OR build_product NOT IN ('ULTRA DIMENSION 1000', 'VERIWIDE-A', 'VERIFINE-A',
    'DIMENSION 6', 'VERISMART-A', 'ULTRA VERIFINE-A', 'VERIWIDE', 'ULTRA DIMENSION 800 AOI',
    'ULTRA DIMENSION 700 AOI', 'APEIRON 800SBS', 'TORNADO', 'TITANIUM 900', 'CASTOR TOOL',
    'ULTRA PERFIX 500 P', 'VERISMART', 'AIM 600', 'ULTRA DIMENSION LV', 'APEIRON 800XT')
),
decoded AS (
  SELECT *,
    CASE WHEN regexp_full_match('20' || substring(build_qtr, 3, 2), '[0-9]+')
         THEN CAST('20' || substring(build_qtr, 3, 2) AS INTEGER) END AS build_year,
    CASE WHEN regexp_full_match(substring(build_qtr, 6, 1), '[0-9]')
         THEN CAST(substring(build_qtr, 6, 1) AS INTEGER) ELSE 0 END AS build_quarter
  FROM scoped
),
horizon AS (
  SELECT *, CASE WHEN year(mfg_commit_date) = $cy AND quarter(mfg_commit_date) = $cq THEN 'Y' ELSE 'N' END AS revenue
  FROM decoded
  WHERE (build_year = $cy AND build_quarter >= $cq) OR (build_year > $cy AND build_year < $ey)
     OR (build_year = $ey AND build_quarter <= $eq)
),
wd AS (
  SELECT _pos, product,
    COALESCE(CAST(ceil(CASE WHEN regexp_full_match(opt_raw, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(opt_raw, E' \t\n\r\f\v') AS DOUBLE) END) AS BIGINT), 0) AS opt_wd,
    COALESCE(CAST(ceil(CASE WHEN regexp_full_match(assy_raw, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(assy_raw, E' \t\n\r\f\v') AS DOUBLE) END) AS BIGINT), 0) AS assy_wd,
    COALESCE(CAST(ceil(CASE WHEN regexp_full_match(debug_raw, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(debug_raw, E' \t\n\r\f\v') AS DOUBLE) END) AS BIGINT), 0) AS debug_wd,
    COALESCE(CAST(ceil(CASE WHEN regexp_full_match(int_raw, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(int_raw, E' \t\n\r\f\v') AS DOUBLE) END) AS BIGINT), 0) AS int_wd,
    COALESCE(CAST(ceil(CASE WHEN regexp_full_match(pack_raw, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(pack_raw, E' \t\n\r\f\v') AS DOUBLE) END) AS BIGINT), 0) AS pack_wd
  FROM stage_workdays
),
prepared AS (
  SELECT h._pos, s._pos AS shortcut_pos, w._pos AS workday_pos,
    COALESCE(h.slot_id, '') AS slot_id, COALESCE(h.source_id, '') AS source_id,
    COALESCE(h.build_qtr, '') AS build_qtr, COALESCE(h.forecast_product, '') AS forecast_product,
    COALESCE(h.fab_name, '') AS fab_name, COALESCE(h.product_family, '') AS product_family,
    COALESCE(s.product, '') AS product, COALESCE(h.build_complete, '') AS build_complete,
    h.mfg_commit_date, COALESCE(h.ship_qtr, '') AS ship_qtr, h.revenue,
    COALESCE(w.opt_wd, 0) AS opt_wd, COALESCE(w.assy_wd, 0) AS assy_wd, COALESCE(w.debug_wd, 0) AS debug_wd,
    COALESCE(w.int_wd, 0) AS int_wd, COALESCE(w.pack_wd, 0) AS pack_wd
  FROM horizon h
  LEFT JOIN product_shortcuts s ON h.build_product IS NOT DISTINCT FROM s.build_product
  LEFT JOIN wd w ON s.product IS NOT DISTINCT FROM w.product
),
winners AS (
  SELECT * FROM prepared
  QUALIFY row_number() OVER (PARTITION BY slot_id ORDER BY _pos DESC, shortcut_pos DESC NULLS LAST,
                                                        workday_pos DESC NULLS LAST) = 1
),
kept AS (
  SELECT * FROM prev_plan WHERE slot_id IS NOT NULL AND slot_id <> ''
  QUALIFY row_number() OVER (PARTITION BY slot_id ORDER BY _pos) = 1
),
refreshed AS (
  SELECT k._pos,
    k.slot_id,
    CASE WHEN w.slot_id IS NOT NULL THEN w.source_id ELSE k.source_id END AS source_id,
    CASE WHEN w.slot_id IS NOT NULL THEN w.build_qtr ELSE k.build_qtr END AS build_qtr,
    CASE WHEN w.slot_id IS NOT NULL THEN w.forecast_product ELSE k.forecast_product END AS forecast_product,
    CASE WHEN w.slot_id IS NOT NULL THEN w.fab_name ELSE k.fab_name END AS fab_name,
    k.machine_name,
    CASE WHEN w.slot_id IS NOT NULL THEN w.product_family ELSE k.product_family END AS product_family,
    CASE WHEN w.slot_id IS NOT NULL THEN w.product ELSE k.product END AS product,
    CASE WHEN w.slot_id IS NOT NULL THEN w.build_complete ELSE k.build_complete END AS build_complete,
    k.status, k.opt_resource, k.int_resource, k.assy_resource, k.room,
    k.oh_pd, k.flex_pd, k.gripper_pd, k.chamber_pd,
    k.opt_start, k.opt_wd, k.opt_end, k.assy_start, k.assy_wd, k.assy_end,
    k.debug_start, k.debug_wd, k.debug_end, k.int_start, k.int_wd, k.int_end,
    k.pack_start, k.pack_wd, k.pack_end, k.pack_needed,
    CASE WHEN w.slot_id IS NOT NULL THEN w.mfg_commit_date ELSE k.mfg_commit_date END AS mfg_commit_date,
    CASE WHEN w.slot_id IS NOT NULL THEN w.ship_qtr ELSE k.ship_qtr END AS ship_qtr,
    CASE WHEN w.slot_id IS NOT NULL THEN w.revenue ELSE k.revenue END AS revenue
  FROM kept k LEFT JOIN winners w ON k.slot_id = w.slot_id
  UNION ALL
  SELECT w._pos + (SELECT COALESCE(max(_pos), 0) FROM prev_plan),
    w.slot_id, w.source_id, w.build_qtr, w.forecast_product, w.fab_name,
    '' AS machine_name, w.product_family, w.product, w.build_complete,
    '' AS status, '' AS opt_resource, '' AS int_resource, '' AS assy_resource, '' AS room,
    '' AS oh_pd, '' AS flex_pd, '' AS gripper_pd, '' AS chamber_pd,
    CAST(NULL AS DATE) AS opt_start, w.opt_wd, CAST(NULL AS DATE) AS opt_end,
    CAST(NULL AS DATE) AS assy_start, w.assy_wd, CAST(NULL AS DATE) AS assy_end,
    CAST(NULL AS DATE) AS debug_start, w.debug_wd, CAST(NULL AS DATE) AS debug_end,
    CAST(NULL AS DATE) AS int_start, w.int_wd, CAST(NULL AS DATE) AS int_end,
    CAST(NULL AS DATE) AS pack_start, w.pack_wd, CAST(NULL AS DATE) AS pack_end,
    CAST(NULL AS VARCHAR) AS pack_needed,
    w.mfg_commit_date, w.ship_qtr, w.revenue
  FROM winners w WHERE NOT EXISTS (SELECT 1 FROM kept k WHERE k.slot_id = w.slot_id)
),
actions AS (
  SELECT r.*, k._pos AS k_pos,
    CASE WHEN k.slot_id IS NOT NULL AND f.slot_id IS NOT NULL THEN 'updated'
         WHEN k.slot_id IS NOT NULL THEN 'kept' ELSE 'inserted' END AS action,
    k.source_id AS old_source_id, k.build_qtr AS old_build_qtr, k.forecast_product AS old_forecast_product,
    k.fab_name AS old_fab_name, k.product_family AS old_product_family, k.product AS old_product,
    k.build_complete AS old_build_complete, k.mfg_commit_date AS old_mfg_commit_date,
    k.ship_qtr AS old_ship_qtr, k.revenue AS old_revenue
  FROM refreshed r
  LEFT JOIN kept k ON r.slot_id = k.slot_id
  LEFT JOIN (SELECT DISTINCT slot_id FROM prepared) f ON r.slot_id = f.slot_id
)
