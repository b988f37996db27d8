SELECT state_name,
       (row_number() OVER (PARTITION BY state_name ORDER BY fraud_rate DESC, n_entries DESC, pos_id))::INT AS risk_rank,
       pos_id, n_entries, n_fraud, fraud_rate
FROM (
    SELECT state_name, pos_id, count(*) AS n_entries, count(*) FILTER (status = 'FRAUD') AS n_fraud,
           n_fraud / n_entries AS fraud_rate
    FROM txn_ledger JOIN @places USING (postcode)
    WHERE status IN ('GENUINE', 'FRAUD') AND pos_id IS NOT NULL
    GROUP BY state_name, pos_id
)
WHERE n_entries >= 10 AND n_fraud >= 1
QUALIFY risk_rank <= 10
