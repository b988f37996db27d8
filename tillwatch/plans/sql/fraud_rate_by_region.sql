SELECT ['city', 'state', '', 'total'][grouping(state, town) + 1] AS region_level,
       coalesce(state, '(all)') AS state_name,
       coalesce(town, '(all)') AS city,
       count(*) AS n_entries,
       count(*) FILTER (status = 'FRAUD') AS n_fraud,
       sum(if(status = 'FRAUD', amount, 0))::BIGINT AS fraud_amount,
       n_fraud / n_entries AS fraud_rate
FROM (
    SELECT status, amount, coalesce(state_name, '(unknown)') AS state, coalesce(city, '(unknown)') AS town
    FROM txn_ledger LEFT JOIN @places USING (postcode)
    WHERE status IN ('GENUINE', 'FRAUD')
)
GROUP BY ROLLUP (state, town)
HAVING n_entries > 0
