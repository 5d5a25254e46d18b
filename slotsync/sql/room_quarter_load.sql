SELECT room, build_qtr, count(*) AS slots,
  CAST(sum(COALESCE(opt_wd, 0) + COALESCE(assy_wd, 0) + COALESCE(debug_wd, 0) + COALESCE(int_wd, 0) + COALESCE(pack_wd, 0)) AS BIGINT) AS workdays
FROM refreshed WHERE room IS NOT NULL AND room <> '' GROUP BY room, build_qtr
