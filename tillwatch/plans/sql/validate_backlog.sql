SELECT seq,
       CASE WHEN NOT is_complete THEN 'missing_field' WHEN b.event_ts IS NULL THEN 'bad_date' END AS reject_reason,
       if(reject_reason IS NULL, b.event_ts, NULL) AS event_ts,
       if(reject_reason IS NULL, concat_ws(chr(2), member_id, transaction_dt, amount), NULL) AS ledger_key
FROM @backlog b
