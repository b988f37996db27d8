WITH RECURSIVE turns AS MATERIALIZED (
    SELECT p.*, point, row_number() OVER (PARTITION BY card_id ORDER BY seq) AS turn
    FROM @payments p LEFT JOIN @places USING (postcode)
), walk AS (
    SELECT card_id, 0::BIGINT AS turn, c.card_id IS NOT NULL AS known, score, c.ucl AS stored_ucl,
           last_postcode, last_ts, point AS last_point, coalesce(amounts, [])::HUGEINT[] AS amounts,
           NULL::INT AS ucl_met, NULL::VARCHAR[] AS verdict
    FROM (SELECT DISTINCT card_id FROM turns)
    LEFT JOIN @profiles c USING (card_id)
    LEFT JOIN (
        SELECT card_id, list(amount ORDER BY age DESC) AS amounts FROM @history WHERE age <= 10 GROUP BY card_id
    ) USING (card_id)
    LEFT JOIN @places ON postcode = last_postcode
    UNION ALL
    SELECT card_id, turn + 1, known, score, stored_ucl,
           if(moves, postcode, last_postcode), if(moves, event_ts, last_ts), if(moves, point, last_point),
           if(moves, list_append(amounts[if(len(amounts) = 10, 2, 1):], amount), amounts), ucl, decision
    FROM (
        SELECT *,
               CASE WHEN NOT known THEN ['FRAUD', 'unknown_card']
                    WHEN score = 0 AND ucl = 0 AND last_postcode = 0 THEN ['GENUINE', 'new_card']
                    WHEN score IS NULL OR ucl IS NULL OR last_postcode IS NULL OR last_ts IS NULL
                        THEN ['UNSCORED', 'bad_profile']
                    WHEN score < 200 THEN ['FRAUD', 'low_score']
                    WHEN amount > ucl THEN ['FRAUD', 'over_ucl']
                    WHEN km IS NULL THEN ['UNSCORED', 'unknown_postcode']
                    WHEN km > 0.25 * abs(epoch(event_ts) - epoch(last_ts)) THEN ['FRAUD', 'too_fast']
                    ELSE ['GENUINE', 'passed'] END AS decision,
               decision[1] = 'GENUINE' AS moves
        FROM (
            SELECT w.*, t.amount, t.postcode, t.event_ts, t.point,
                   111.18957696 * degrees(2 * asin(list_distance(last_point, t.point) / nextafter(2::DOUBLE, 3))) AS km,
                   list_sum(amounts) AS total,
                   9 * (10 * list_sum([a * a FOR a IN amounts]) - total * total) AS radicand,
                   round(sqrt(if(len(amounts) = 10, radicand, 0)))::HUGEINT AS root,
                   CASE WHEN NOT known THEN NULL
                        WHEN len(amounts) < 10 THEN stored_ucl
                        ELSE least(floor((total + root - (root * root > radicand)::INT) / 10), 2147483647)::INT
                   END AS ucl
            FROM walk w JOIN turns t ON t.card_id = w.card_id AND t.turn = w.turn + 1
        )
    )
)
SELECT seq, card_id, amount, ucl_met AS ucl, verdict[1] AS status, verdict[2] AS reason
FROM walk JOIN turns USING (card_id, turn)
