SELECT DISTINCT _pos, source_id, build_qtr, _pos = (SELECT max(_pos) FROM prepared WHERE slot_id = '') AS wins
FROM prepared WHERE slot_id = ''
