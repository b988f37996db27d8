SELECT member_id,
       count(*) AS n_entries,
       count(DISTINCT card_id) AS n_cards,
       sum(if(status = 'GENUINE', amount, 0))::BIGINT AS genuine_amount,
       sum(if(status = 'FRAUD', amount, 0))::BIGINT AS fraud_amount,
       count(DISTINCT card_id) FILTER (status = 'FRAUD') AS n_fraud_cards,
       max(event_ts) FILTER (status = 'FRAUD') AS last_fraud_ts
FROM @entries
GROUP BY member_id
