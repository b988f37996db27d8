SELECT card_id, n_used, last_ts, ucl FROM @limits
