SELECT stage, resource, build_qtr, count(*) AS slots, CAST(sum(COALESCE(wd, 0)) AS BIGINT) AS workdays
FROM (SELECT 'opt' AS stage, opt_resource AS resource, build_qtr, opt_wd AS wd FROM refreshed
      UNION ALL SELECT 'assy', assy_resource, build_qtr, assy_wd FROM refreshed
      UNION ALL SELECT 'int', int_resource, build_qtr, int_wd FROM refreshed) s
WHERE resource IS NOT NULL AND resource <> '' GROUP BY stage, resource, build_qtr
