-- The payments in the accepted messages.
SELECT seq, arrived_at, card_id, member_id, amount, pos_id, postcode, transaction_dt, event_ts
FROM @checked
WHERE refusal IS NULL
