SELECT card_id, window_start,
       count(*) AS n_txns, sum(amount)::BIGINT AS total_amount, count(DISTINCT postcode) AS n_postcodes
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTES, event_ts) - to_minutes(unnest([0, 5])) AS window_start FROM @decoded)
GROUP BY ALL
HAVING n_txns >= 4
