SELECT date_trunc('hour', event_ts) AS hour_start,
       coalesce(state_name, '(unknown)') AS state_name,
       count(*) AS n_txns,
       count(*) FILTER (status = 'FRAUD') AS n_fraud,
       count(*) FILTER (status = 'UNSCORED') AS n_unscored,
       sum(if(status = 'FRAUD', amount, 0))::BIGINT AS fraud_amount
FROM @live_verdicts LEFT JOIN @places USING (postcode)
GROUP BY ALL
