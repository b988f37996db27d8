SELECT seq, card_id,
       count(*) OVER last_hour AS n_1h,
       (sum(amount) OVER last_hour)::BIGINT AS amount_1h,
       count(*) OVER last_day AS n_24h,
       (sum(amount) OVER last_day)::BIGINT AS amount_24h,
       count(DISTINCT pos_id) OVER last_day AS terminals_24h
FROM @payments
WINDOW last_hour AS (PARTITION BY card_id ORDER BY epoch(event_ts) RANGE BETWEEN 3600 PRECEDING AND CURRENT ROW),
       last_day AS (PARTITION BY card_id ORDER BY epoch(event_ts) RANGE BETWEEN 86400 PRECEDING AND CURRENT ROW)
