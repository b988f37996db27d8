SELECT seq, card_id, amount, postcode, event_ts, status, reason FROM @verdicts
