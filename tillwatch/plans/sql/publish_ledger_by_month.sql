SELECT if(event_ts IS NULL, 'unknown', transaction_dt[7:10] || transaction_dt[3:5]) AS txn_month,
       count(*) AS n_entries,
       sum(amount)::BIGINT AS total_amount,
       count(*) FILTER (status = 'GENUINE') AS n_genuine,
       count(*) FILTER (status = 'FRAUD') AS n_fraud,
       count(DISTINCT card_id) AS n_cards
FROM @entries
GROUP BY ALL
