WITH d AS (
  SELECT *,
    CASE WHEN regexp_full_match('20' || substring(build_qtr, 3, 2), '[0-9]+') THEN CAST('20' || substring(build_qtr, 3, 2) AS INTEGER) END AS y,
    CASE WHEN regexp_full_match(substring(build_qtr, 6, 1), '[0-9]') THEN CAST(substring(build_qtr, 6, 1) AS INTEGER) ELSE 0 END AS q
  FROM refreshed),
m AS (
  SELECT slot_id, build_qtr, list_filter([
    CASE WHEN machine_name IS NULL OR machine_name = '' THEN 'machine_name' END,
    CASE WHEN opt_resource IS NULL OR opt_resource = '' THEN 'opt_resource' END,
    CASE WHEN assy_resource IS NULL OR assy_resource = '' THEN 'assy_resource' END,
    CASE WHEN int_resource IS NULL OR int_resource = '' THEN 'int_resource' END,
    CASE WHEN room IS NULL OR room = '' THEN 'room' END], lambda x: x IS NOT NULL) AS missing
  FROM d WHERE (y = $cy AND q >= $cq) OR (y > $cy AND y < $ey) OR (y = $ey AND q <= $eq))
SELECT * FROM m WHERE len(missing) > 0
