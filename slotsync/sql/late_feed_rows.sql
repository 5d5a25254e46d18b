SELECT _pos, slot_id, changed_at, prior_max_changed_at,
  CAST(floor(epoch_us(prior_max_changed_at - changed_at) / 1000000.0) AS BIGINT) AS lag_seconds
FROM (SELECT *, max(changed_at) OVER (PARTITION BY slot_id ORDER BY _pos
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_changed_at
      FROM slot_feed WHERE slot_id IS NOT NULL) f
WHERE changed_at < prior_max_changed_at
