SELECT card_id, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS n_txns, sum(amount)::BIGINT AS total_amount,
       count(DISTINCT postcode) AS n_postcodes, bool_or(is_last) AS is_open
FROM (
    SELECT *,
           row_number() OVER card - row_number() OVER (PARTITION BY card_id, status ORDER BY seq) AS island,
           lead(seq) OVER card IS NULL AS is_last
    FROM @verdicts
    WINDOW card AS (PARTITION BY card_id ORDER BY seq)
)
WHERE status = 'FRAUD'
GROUP BY card_id, island
HAVING n_txns >= 3
