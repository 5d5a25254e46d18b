SELECT product, count(*) AS slots, min(t) AS min_total, max(t) AS max_total, avg(t) AS avg_total
FROM (SELECT product, COALESCE(opt_wd, 0) + COALESCE(assy_wd, 0) + COALESCE(debug_wd, 0) + COALESCE(int_wd, 0)
        + COALESCE(pack_wd, 0) AS t FROM refreshed) r
GROUP BY product
