SELECT slot_id, _pos, source_id, product, build_qtr, revenue, opt_wd, assy_wd, debug_wd, int_wd, pack_wd
FROM actions WHERE action = 'inserted'
