SELECT card_id, row_number() OVER versions AS version_no, seq AS from_seq, lead(seq) OVER versions AS to_seq,
       postcode AS last_postcode, event_ts AS last_ts, later_frauds - lead(later_frauds, 1, 0) OVER versions AS n_fraud
FROM (
    SELECT *, count(*) FILTER (status = 'FRAUD') OVER (PARTITION BY card_id ORDER BY seq DESC) AS later_frauds
    FROM @verdicts
)
WHERE status = 'GENUINE'
WINDOW versions AS (PARTITION BY card_id ORDER BY seq)
