SELECT * FROM (VALUES
  ('input', 1, (SELECT count(*) FROM slot_feed)),
  ('scope', 2, (SELECT count(*) FROM renamed)),
  ('denylist', 3, (SELECT count(*) FROM scoped)),
  ('horizon', 4, (SELECT count(*) FROM horizon)),
  ('lookups', 5, (SELECT count(*) FROM prepared)),
  ('dedup', 6, (SELECT count(DISTINCT slot_id) FROM prepared))) t(step, step_no, rows)
