-- Judges each card's payments one after another. The caller defines three tables: queue (the payments, with
-- their position), seeds (the profiles to start from) and settings (score and speed limits).
WITH RECURSIVE turns AS MATERIALIZED (
    SELECT p.*, point, row_number() OVER (PARTITION BY card_id ORDER BY position) AS turn
    FROM queue p LEFT JOIN @places USING (postcode)
), walk AS (
    SELECT card_id, 0::BIGINT AS turn, min_score, max_speed, s.card_id IS NOT NULL AS known, score, ucl,
           last_postcode, last_ts, point AS last_point,
           NULL::INT AS prior_postcode, NULL::TIMESTAMP AS prior_ts, NULL::DOUBLE AS km, NULL::VARCHAR AS reason
    FROM (SELECT DISTINCT card_id FROM turns)
    LEFT JOIN seeds s USING (card_id)
    LEFT JOIN @places ON postcode = last_postcode,
    settings
    UNION ALL
    SELECT card_id, turn + 1, min_score, max_speed, known, score, ucl,
           if(moves, postcode, last_postcode), if(moves, event_ts, last_ts), if(moves, point, last_point),
           last_postcode, last_ts, distance, decision
    FROM (
        SELECT w.*, t.postcode, t.event_ts, t.point,
               list_distance(last_point, t.point) AS chord,
               111.18957696 * degrees(2 * asin(chord / nextafter(2::DOUBLE, 3))) AS distance,
               CASE WHEN NOT known THEN 'unknown_card'
                    WHEN score = 0 AND ucl = 0 AND last_postcode = 0 THEN 'new_card'
                    WHEN score IS NULL OR ucl IS NULL OR last_postcode IS NULL OR last_ts IS NULL THEN 'bad_profile'
                    WHEN score < min_score THEN 'low_score'
                    WHEN amount > ucl THEN 'over_ucl'
                    WHEN distance IS NULL THEN 'unknown_postcode'
                    WHEN distance > max_speed * abs(epoch(t.event_ts) - epoch(last_ts)) THEN 'too_fast'
                    ELSE 'passed' END AS decision,
               decision IN ('new_card', 'passed') AS moves
        FROM walk w JOIN turns t ON t.card_id = w.card_id AND t.turn = w.turn + 1
    )
)
SELECT seq, card_id, member_id, amount, pos_id, postcode, transaction_dt, event_ts,
       concat_ws(chr(2), member_id, transaction_dt, amount) AS ledger_key,
       min_score, max_speed, score, ucl, prior_postcode, prior_ts, km, reason,
       CASE WHEN reason IN ('new_card', 'passed') THEN 'GENUINE'
            WHEN reason IN ('bad_profile', 'unknown_postcode') THEN 'UNSCORED'
            ELSE 'FRAUD' END AS status
FROM walk JOIN turns USING (card_id, turn)
