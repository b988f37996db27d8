SELECT card_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS n_txns,
       sum(amount)::BIGINT AS total_amount
FROM (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY card_id ORDER BY event_ts) AS session
    FROM (
        SELECT *, epoch(event_ts) - lag(epoch(event_ts)) OVER (PARTITION BY card_id ORDER BY event_ts) AS pause
        FROM @decoded
    )
)
GROUP BY card_id, session
