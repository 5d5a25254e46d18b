WITH s AS (SELECT * FROM horizon QUALIFY row_number() OVER (PARTITION BY COALESCE(slot_id, '') ORDER BY _pos DESC) = 1),
k AS (SELECT product_family, CASE WHEN build_quarter BETWEEN 1 AND 4
        THEN build_year * 4 + build_quarter - ($cy * 4 + $cq) END AS k FROM s)
SELECT product_family,
  count(*) FILTER (WHERE k = 0) AS q0, count(*) FILTER (WHERE k = 1) AS q1, count(*) FILTER (WHERE k = 2) AS q2,
  count(*) FILTER (WHERE k = 3) AS q3, count(*) FILTER (WHERE k = 4) AS q4, count(*) FILTER (WHERE k = 5) AS q5,
  count(*) FILTER (WHERE k = 6) AS q6, count(*) FILTER (WHERE k = 7) AS q7, count(*) FILTER (WHERE k = 8) AS q8,
  count(*) FILTER (WHERE k IS NULL OR k NOT BETWEEN 0 AND 8) AS undated, count(*) AS total
FROM k GROUP BY product_family
