WITH r AS (
  SELECT division, plan_product_type, build_qtr,
    CASE build_product WHEN 'AOI FINE HT' THEN 'LUMINA HP' WHEN 'AOI FINE' THEN 'LUMINA HS'
      WHEN 'LUMINA HT' THEN 'LUMINA HP' ELSE build_product END AS bp,
    CASE WHEN regexp_full_match('20' || substring(build_qtr, 3, 2), '[0-9]+') THEN CAST('20' || substring(build_qtr, 3, 2) AS INTEGER) END AS y,
    CASE WHEN regexp_full_match(substring(build_qtr, 6, 1), '[0-9]') THEN CAST(substring(build_qtr, 6, 1) AS INTEGER) ELSE 0 END AS q
  FROM slot_feed),
c AS (
  SELECT CASE WHEN division IS DISTINCT FROM 'PCB' THEN 'division'
              WHEN plan_product_type IS DISTINCT FROM 'Tool' THEN 'product_type'
              WHEN bp IN ('ULTRA DIMENSION 1000', 'VERIWIDE-A', 'VERIFINE-A', 'DIMENSION 6', 'VERISMART-A',
                'ULTRA VERIFINE-A', 'VERIWIDE', 'ULTRA DIMENSION 800 AOI', 'ULTRA DIMENSION 700 AOI', 'APEIRON 800SBS',
                'TORNADO', 'TITANIUM 900', 'CASTOR TOOL', 'ULTRA PERFIX 500 P', 'VERISMART', 'AIM 600',
                'ULTRA DIMENSION LV', 'APEIRON 800XT') THEN 'denylist'
              WHEN NOT COALESCE((y = $cy AND q >= $cq) OR (y > $cy AND y < $ey) OR (y = $ey AND q <= $eq), false)
                THEN 'horizon' END AS reason,
    CASE WHEN division IS DISTINCT FROM 'PCB' THEN division WHEN plan_product_type IS DISTINCT FROM 'Tool'
      THEN plan_product_type WHEN bp IN ('ULTRA DIMENSION 1000', 'VERIWIDE-A', 'VERIFINE-A', 'DIMENSION 6',
        'VERISMART-A', 'ULTRA VERIFINE-A', 'VERIWIDE', 'ULTRA DIMENSION 800 AOI', 'ULTRA DIMENSION 700 AOI',
        'APEIRON 800SBS', 'TORNADO', 'TITANIUM 900', 'CASTOR TOOL', 'ULTRA PERFIX 500 P', 'VERISMART', 'AIM 600',
        'ULTRA DIMENSION LV', 'APEIRON 800XT') THEN bp ELSE build_qtr END AS value
  FROM r)
SELECT reason, value, count(*) AS rows FROM c WHERE reason IS NOT NULL GROUP BY reason, value
