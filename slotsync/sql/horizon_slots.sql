SELECT COALESCE(slot_id, '') AS slot_id, _pos, build_product, product_family, build_qtr, build_year,
  build_quarter, mfg_commit_date, revenue
FROM horizon
QUALIFY row_number() OVER (PARTITION BY COALESCE(slot_id, '') ORDER BY _pos DESC) = 1
