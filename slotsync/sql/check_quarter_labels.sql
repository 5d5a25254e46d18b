SELECT _pos, label_column, slot_id, label
FROM (SELECT _pos, 'build_qtr' AS label_column, slot_id, build_qtr AS label FROM scoped
      UNION ALL SELECT _pos, 'ship_qtr', slot_id, ship_qtr FROM scoped) l
WHERE NOT COALESCE(regexp_full_match('20' || substring(label, 3, 2), '[0-9]+'), false)
