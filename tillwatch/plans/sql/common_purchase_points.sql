SELECT pos_id,
       count(DISTINCT card_id) AS n_cards,
       count(DISTINCT card_id) FILTER (event_ts < fraud_ts AND event_ts >= fraud_ts - INTERVAL 90 DAYS) AS n_victims,
       n_victims / n_cards AS victim_share
FROM @history
LEFT JOIN (SELECT card_id, min(event_ts) AS fraud_ts FROM @payments WHERE seq IN @disputed GROUP BY ALL) USING (card_id)
WHERE pos_id IS NOT NULL
GROUP BY pos_id
HAVING n_victims >= 2
