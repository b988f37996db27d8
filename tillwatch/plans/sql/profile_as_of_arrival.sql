WITH in_force AS (
    SELECT seq, qualifier, put_id, number
    FROM card_txns t JOIN @writes w ON w.card_id = t.card_id AND written_at <= arrived_at
    QUALIFY row_number() OVER (PARTITION BY seq, qualifier ORDER BY written_at DESC, put_id DESC) = 1
)
SELECT t.seq, card_id,
       if(s.put_id IS NULL, p.score, s.number) AS score,
       if(u.put_id IS NULL, p.ucl, u.number) AS ucl,
       s.put_id AS score_put_id,
       u.put_id AS ucl_put_id
FROM card_txns t
LEFT JOIN @profiles p USING (card_id)
LEFT JOIN in_force s ON s.seq = t.seq AND s.qualifier = 'score'
LEFT JOIN in_force u ON u.seq = t.seq AND u.qualifier = 'ucl'
