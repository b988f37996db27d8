WITH RECURSIVE turns AS MATERIALIZED (
    SELECT e.*, point, row_number() OVER (PARTITION BY card_id ORDER BY arrived_at, seq NULLS FIRST, put_id) AS turn
    FROM (
        SELECT *, 'payment' AS kind FROM @decoded
        UNION ALL BY NAME
        SELECT card_id, put_id, written_at AS arrived_at, qualifier AS kind,
               number, number AS postcode, moment AS event_ts
        FROM @writes
    ) e LEFT JOIN @places USING (postcode)
), walk AS (
    SELECT card_id, 0::BIGINT AS turn, c.card_id IS NOT NULL AS known, score, ucl,
           last_postcode, point AS last_point, last_ts, NULL::VARCHAR[] AS verdict
    FROM (SELECT DISTINCT card_id FROM turns)
    LEFT JOIN @profiles c USING (card_id)
    LEFT JOIN @places ON postcode = last_postcode
    UNION ALL
    SELECT card_id, turn + 1, known OR kind <> 'payment',
           if(kind = 'score', number, score),
           if(kind = 'ucl', number, ucl),
           if(moves OR kind = 'postcode', postcode, last_postcode),
           if(moves OR kind = 'postcode', point, last_point),
           if(moves OR kind = 'transactiondt', event_ts, last_ts),
           decision
    FROM (
        SELECT w.*, kind, number, t.postcode, t.event_ts, t.point,
               111.18957696 * degrees(2 * asin(list_distance(last_point, t.point) / nextafter(2::DOUBLE, 3))) AS km,
               CASE WHEN kind <> 'payment' THEN NULL
                    WHEN NOT known THEN ['FRAUD', 'unknown_card']
                    WHEN score = 0 AND ucl = 0 AND last_postcode = 0 THEN ['GENUINE', 'new_card']
                    WHEN score IS NULL OR ucl IS NULL OR last_postcode IS NULL OR last_ts IS NULL
                        THEN ['UNSCORED', 'bad_profile']
                    WHEN score < 200 THEN ['FRAUD', 'low_score']
                    WHEN amount > ucl THEN ['FRAUD', 'over_ucl']
                    WHEN km IS NULL THEN ['UNSCORED', 'unknown_postcode']
                    WHEN km > 0.25 * abs(epoch(t.event_ts) - epoch(last_ts)) THEN ['FRAUD', 'too_fast']
                    ELSE ['GENUINE', 'passed'] END AS decision,
               decision[1] = 'GENUINE' AS moves
        FROM walk w JOIN turns t ON t.card_id = w.card_id AND t.turn = w.turn + 1
    )
)
SELECT seq, card_id, score, ucl, verdict[1] AS status, verdict[2] AS reason
FROM walk JOIN turns USING (card_id, turn)
WHERE kind = 'payment'
