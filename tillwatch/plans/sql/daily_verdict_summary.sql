SELECT event_ts::DATE AS event_date, reason, status,
       count(*) AS n_txns,
       count(DISTINCT card_id) AS n_cards,
       sum(amount)::BIGINT AS total_amount,
       count(*) / sum(count(*)) OVER (PARTITION BY event_date) AS share_of_day
FROM @verdicts
GROUP BY event_date, reason, status
