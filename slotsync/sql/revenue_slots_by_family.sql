SELECT product_family, count(*) AS slots, count(*) FILTER (WHERE revenue = 'Y') AS revenue_slots,
  CAST(count(*) FILTER (WHERE revenue = 'Y') AS DOUBLE) / count(*) AS revenue_share
FROM (SELECT * FROM horizon QUALIFY row_number() OVER (PARTITION BY COALESCE(slot_id, '') ORDER BY _pos DESC) = 1) s
GROUP BY product_family
