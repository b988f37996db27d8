SELECT DISTINCT report_id, txn_seq, card_id, amount,
       (epoch_us(reported_at) - epoch_us(arrived_at)) // 1000000 AS delay_s
FROM chargebacks JOIN card_txns ON seq = txn_seq
WHERE reported_at BETWEEN arrived_at AND arrived_at + INTERVAL 30 DAYS
