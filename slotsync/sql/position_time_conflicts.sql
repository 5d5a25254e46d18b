WITH h AS (SELECT * REPLACE (COALESCE(slot_id, '') AS slot_id) FROM horizon),
p AS (SELECT * FROM h QUALIFY row_number() OVER (PARTITION BY slot_id ORDER BY _pos DESC) = 1),
t AS (SELECT * FROM h QUALIFY row_number() OVER (PARTITION BY slot_id ORDER BY changed_at DESC NULLS LAST, _pos DESC) = 1)
SELECT p.slot_id, p._pos AS pos_winner, t._pos AS time_winner, p.source_id IS NOT DISTINCT FROM t.source_id AND p.build_qtr IS NOT DISTINCT FROM t.build_qtr AND p.forecast_product IS NOT DISTINCT FROM t.forecast_product AND p.fab_name IS NOT DISTINCT FROM t.fab_name AND p.product_family IS NOT DISTINCT FROM t.product_family AND p.build_product IS NOT DISTINCT FROM t.build_product AND p.build_complete IS NOT DISTINCT FROM t.build_complete AND p.mfg_commit_date IS NOT DISTINCT FROM t.mfg_commit_date AND p.ship_qtr IS NOT DISTINCT FROM t.ship_qtr AND p.revenue IS NOT DISTINCT FROM t.revenue AS same_values
FROM p JOIN t ON p.slot_id = t.slot_id WHERE p._pos <> t._pos
