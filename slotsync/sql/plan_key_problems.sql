SELECT _pos, slot_id, CASE WHEN slot_id IS NULL THEN 'null_key' ELSE 'blank_key' END AS reason,
  CAST(NULL AS BIGINT) AS first_pos
FROM prev_plan WHERE slot_id IS NULL OR slot_id = ''
UNION ALL
SELECT _pos, slot_id, 'duplicate', first_pos
FROM (SELECT _pos, slot_id, min(_pos) OVER (PARTITION BY slot_id) AS first_pos
      FROM prev_plan WHERE slot_id <> '') p
WHERE _pos > first_pos
