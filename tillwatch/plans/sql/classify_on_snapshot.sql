SELECT seq, card_id, verdict[1] AS status, verdict[2] AS reason
FROM (
    SELECT seq, card_id,
           CASE WHEN unknown_card THEN ['FRAUD', 'unknown_card']
                WHEN new_card THEN ['GENUINE', 'new_card']
                WHEN bad_profile THEN ['UNSCORED', 'bad_profile']
                WHEN low_score THEN ['FRAUD', 'low_score']
                WHEN over_ucl THEN ['FRAUD', 'over_ucl']
                WHEN too_fast IS NULL THEN ['UNSCORED', 'unknown_postcode']
                WHEN too_fast THEN ['FRAUD', 'too_fast']
                ELSE ['GENUINE', 'passed'] END AS verdict
    FROM @flags
)
