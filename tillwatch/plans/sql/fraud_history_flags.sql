SELECT seq, p.card_id,
       count(ledger_key) > 0 AS has_history,
       count(*) FILTER (f.event_ts < p.event_ts) AS prior_frauds,
       max(f.event_ts) FILTER (f.event_ts < p.event_ts) AS last_fraud_ts
FROM @payments p LEFT JOIN @entries f ON f.card_id = p.card_id AND f.status = 'FRAUD'
GROUP BY seq, p.card_id
