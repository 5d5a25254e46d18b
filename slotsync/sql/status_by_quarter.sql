SELECT build_qtr, status, count(*) AS slots FROM refreshed GROUP BY build_qtr, status
