-- The valid backlog rows.
SELECT seq, arrived_at, card_id, member_id, amount, pos_id, postcode, transaction_dt, event_ts
FROM @backlog
WHERE is_complete AND event_ts IS NOT NULL
