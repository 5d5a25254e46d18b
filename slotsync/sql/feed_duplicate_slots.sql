SELECT slot_id, count(*) AS rows, count(DISTINCT _pos) AS feed_rows, max(_pos) AS winner_pos,
  count(DISTINCT build_qtr) AS build_qtr_values
FROM prepared GROUP BY slot_id HAVING count(*) > 1
