WITH p AS (
  SELECT o.slot_id AS old_slot_id, n.slot_id AS new_slot_id, list_filter([
    CASE WHEN o.source_id <> '' AND o.source_id = n.source_id THEN 'source_id' END,
    CASE WHEN o.forecast_product <> '' AND o.forecast_product = n.forecast_product THEN 'forecast_product' END,
    CASE WHEN o.product_family <> '' AND o.product_family = n.product_family THEN 'product_family' END,
    CASE WHEN o.build_qtr <> '' AND o.build_qtr = n.build_qtr THEN 'build_qtr' END,
    CASE WHEN o.ship_qtr <> '' AND o.ship_qtr = n.ship_qtr THEN 'ship_qtr' END,
    CASE WHEN CAST(o.mfg_commit_date AS DATE) = CAST(n.mfg_commit_date AS DATE) THEN 'mfg_commit_date' END], lambda x: x IS NOT NULL) AS agreeing
  FROM actions o JOIN actions n ON o.fab_name = n.fab_name AND o.product = n.product
  WHERE o.action = 'kept' AND n.action = 'inserted' AND n.slot_id <> '' AND o.fab_name <> '' AND o.product <> ''),
s AS (SELECT *, CAST(len(agreeing) AS INTEGER) AS score FROM p),
r AS (SELECT *, rank() OVER (PARTITION BY old_slot_id ORDER BY score DESC) AS o_rank, count(*) OVER (PARTITION BY old_slot_id, score) AS o_ties,
    rank() OVER (PARTITION BY new_slot_id ORDER BY score DESC) AS n_rank, count(*) OVER (PARTITION BY new_slot_id, score) AS n_ties FROM s)
SELECT old_slot_id, new_slot_id, score, agreeing FROM r WHERE score >= 2 AND o_rank = 1 AND o_ties = 1 AND n_rank = 1 AND n_ties = 1
