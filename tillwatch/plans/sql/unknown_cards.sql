SELECT card_id, count(*) AS n_txns, sum(coalesce(amount, 0))::BIGINT AS total_amount,
       count(DISTINCT pos_id) AS n_terminals,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM card_txns ANTI JOIN card_lookup USING (card_id)
WHERE card_id IS NOT NULL
GROUP BY card_id
