SELECT slot_id, build_qtr, mfg_commit_date,
  CAST(row_number() OVER (PARTITION BY build_qtr ORDER BY mfg_commit_date ASC NULLS LAST, _pos) AS INTEGER)
    AS queue_rank
FROM refreshed
