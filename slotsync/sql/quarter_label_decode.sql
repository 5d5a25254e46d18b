SELECT label,
  CASE WHEN regexp_full_match('20' || substring(label, 3, 2), '[0-9]+')
       THEN CAST('20' || substring(label, 3, 2) AS INTEGER) END AS label_year,
  CASE WHEN regexp_full_match(substring(label, 6, 1), '[0-9]') THEN CAST(substring(label, 6, 1) AS INTEGER) ELSE 0 END
    AS label_quarter,
  COALESCE(regexp_full_match('20' || substring(label, 3, 2), '[0-9]+'), false) AS readable,
  count(*) AS rows
FROM (SELECT build_qtr AS label FROM slot_feed UNION ALL SELECT ship_qtr FROM slot_feed) l
GROUP BY label
