SELECT '_pos' AS column_name, 1 AS col_no, count(*) AS rows, count(*) - count(_pos) AS nulls,
  0 AS blanks, count(DISTINCT _pos) AS distinct_values, CAST(NULL AS INTEGER) AS max_length FROM slot_feed
UNION ALL
SELECT 'slot_id' AS column_name, 2 AS col_no, count(*) AS rows, count(*) - count(slot_id) AS nulls,
  count(*) FILTER (WHERE regexp_full_match(slot_id, '[ \t\r\n]*')) AS blanks, count(DISTINCT slot_id) AS distinct_values, CAST(max(length(slot_id)) AS INTEGER) AS max_length FROM slot_feed
UNION ALL
SELECT 'source_id' AS column_name, 3 AS col_no, count(*) AS rows, count(*) - count(source_id) AS nulls,
  count(*) FILTER (WHERE regexp_full_match(source_id, '[ \t\r\n]*')) AS blanks, count(DISTINCT source_id) AS distinct_values, CAST(max(length(source_id)) AS INTEGER) AS max_length FROM slot_feed
UNION ALL
SELECT 'division' AS column_name, 4 AS col_no, count(*) AS rows, count(*) - count(division) AS nulls,
  count(*) FILTER (WHERE regexp_full_match(division, '[ \t\r\n]*')) AS blanks, count(DISTINCT division) AS distinct_values, CAST(max(length(division)) AS INTEGER) AS max_length FROM slot_feed
UNION ALL
SELECT 'plan_product_type' AS column_name, 5 AS col_no, count(*) AS rows, count(*) - count(plan_product_type) AS nulls,
  count(*) FILTER (WHERE regexp_full_match(plan_product_type, '[ \t\r\n]*')) AS blanks, count(DISTINCT plan_product_type) AS distinct_values, CAST(max(length(plan_product_type)) AS INTEGER) AS max_length FROM slot_feed
UNION ALL
SELECT 'build_product' AS column_name, 6 AS col_no, count(*) AS rows, count(*) - count(build_product) AS nulls,
  count(*) FILTER (WHERE regexp_full_match(build_product, '[ \t\r\n]*')) AS blanks, count(DISTINCT build_product) AS distinct_values, CAST(max(length(build_product)) AS INTEGER) AS max_length FROM slot_feed
UNION ALL
SELECT 'build_complete' AS column_name, 7 AS col_no, count(*) AS rows, count(*) - count(build_complete) AS nulls,
  count(*) FILTER (WHERE regexp_full_match(build_complete, '[ \t\r\n]*')) AS blanks, count(DISTINCT build_complete) AS distinct_values, CAST(max(length(build_complete)) AS INTEGER) AS max_length FROM slot_feed
UNION ALL
SELECT 'build_qtr' AS column_name, 8 AS col_no, count(*) AS rows, count(*) - count(build_qtr) AS nulls,
  count(*) FILTER (WHERE regexp_full_match(build_qtr, '[ \t\r\n]*')) AS blanks, count(DISTINCT build_qtr) AS distinct_values, CAST(max(length(build_qtr)) AS INTEGER) AS max_length FROM slot_feed
UNION ALL
SELECT 'ship_qtr' AS column_name, 9 AS col_no, count(*) AS rows, count(*) - count(ship_qtr) AS nulls,
  count(*) FILTER (WHERE regexp_full_match(ship_qtr, '[ \t\r\n]*')) AS blanks, count(DISTINCT ship_qtr) AS distinct_values, CAST(max(length(ship_qtr)) AS INTEGER) AS max_length FROM slot_feed
UNION ALL
SELECT 'mfg_commit_date' AS column_name, 10 AS col_no, count(*) AS rows, count(*) - count(mfg_commit_date) AS nulls,
  0 AS blanks, count(DISTINCT mfg_commit_date) AS distinct_values, CAST(NULL AS INTEGER) AS max_length FROM slot_feed
UNION ALL
SELECT 'forecast_product' AS column_name, 11 AS col_no, count(*) AS rows, count(*) - count(forecast_product) AS nulls,
  count(*) FILTER (WHERE regexp_full_match(forecast_product, '[ \t\r\n]*')) AS blanks, count(DISTINCT forecast_product) AS distinct_values, CAST(max(length(forecast_product)) AS INTEGER) AS max_length FROM slot_feed
UNION ALL
SELECT 'fab_name' AS column_name, 12 AS col_no, count(*) AS rows, count(*) - count(fab_name) AS nulls,
  count(*) FILTER (WHERE regexp_full_match(fab_name, '[ \t\r\n]*')) AS blanks, count(DISTINCT fab_name) AS distinct_values, CAST(max(length(fab_name)) AS INTEGER) AS max_length FROM slot_feed
UNION ALL
SELECT 'product_family' AS column_name, 13 AS col_no, count(*) AS rows, count(*) - count(product_family) AS nulls,
  count(*) FILTER (WHERE regexp_full_match(product_family, '[ \t\r\n]*')) AS blanks, count(DISTINCT product_family) AS distinct_values, CAST(max(length(product_family)) AS INTEGER) AS max_length FROM slot_feed
UNION ALL
SELECT 'changed_at' AS column_name, 14 AS col_no, count(*) AS rows, count(*) - count(changed_at) AS nulls,
  0 AS blanks, count(DISTINCT changed_at) AS distinct_values, CAST(NULL AS INTEGER) AS max_length FROM slot_feed
UNION ALL
SELECT 'remarks' AS column_name, 15 AS col_no, count(*) AS rows, count(*) - count(remarks) AS nulls,
  count(*) FILTER (WHERE regexp_full_match(remarks, '[ \t\r\n]*')) AS blanks, count(DISTINCT remarks) AS distinct_values, CAST(max(length(remarks)) AS INTEGER) AS max_length FROM slot_feed
