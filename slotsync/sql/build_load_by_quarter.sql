SELECT build_qtr, product, count(*) AS slots,
  CAST(sum(COALESCE(opt_wd, 0)) AS BIGINT) AS opt_wd, CAST(sum(COALESCE(assy_wd, 0)) AS BIGINT) AS assy_wd,
  CAST(sum(COALESCE(debug_wd, 0)) AS BIGINT) AS debug_wd, CAST(sum(COALESCE(int_wd, 0)) AS BIGINT) AS int_wd,
  CAST(sum(COALESCE(pack_wd, 0)) AS BIGINT) AS pack_wd,
  CAST(sum(COALESCE(opt_wd, 0) + COALESCE(assy_wd, 0) + COALESCE(debug_wd, 0) + COALESCE(int_wd, 0)
           + COALESCE(pack_wd, 0)) AS BIGINT) AS total_wd
FROM refreshed GROUP BY build_qtr, product
