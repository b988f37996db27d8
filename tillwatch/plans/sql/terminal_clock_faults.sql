SELECT pos_id,
       count(*) AS n_txns,
       count(*) FILTER (delay_s < -300) AS n_ahead,
       count(*) FILTER (delay_s > 365 * 86400) AS n_reset,
       count(*) FILTER (status = 'GENUINE' AND delay_s NOT BETWEEN -300 AND 365 * 86400) AS n_stored,
       max(abs(delay_s)) FILTER (delay_s NOT BETWEEN -300 AND 365 * 86400) AS max_error_s
FROM (
    SELECT v.pos_id, status, (floor(epoch(arrived_at)) - epoch(event_ts))::BIGINT AS delay_s
    FROM @verdicts v JOIN card_txns USING (seq)
)
GROUP BY pos_id
HAVING n_ahead + n_reset > 0
