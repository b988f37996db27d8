SELECT a.state_name AS from_state, b.state_name AS to_state, count(*) AS n_txns, count(DISTINCT card_id) AS n_cards,
       sum(amount)::BIGINT AS total_amount, avg(km) AS mean_km
FROM @verdicts v JOIN @places a ON a.postcode = prior_postcode JOIN @places b ON b.postcode = v.postcode
WHERE reason = 'too_fast'
GROUP BY ALL
