WITH used AS (SELECT * FROM @profiles WHERE (score = 0 AND ucl = 0 AND last_postcode = 0) IS NOT TRUE),
     known AS (SELECT postcode FROM @places)
SELECT card_id, 'score' AS cell, last(number ORDER BY written_at, put_id)::VARCHAR AS cell_value
FROM used JOIN @writes USING (card_id)
WHERE score IS NULL AND qualifier = 'score' AND number IS NOT NULL
GROUP BY card_id
UNION ALL
SELECT card_id, 'ucl', l.ucl::VARCHAR FROM used JOIN @limits l USING (card_id) WHERE used.ucl IS NULL
UNION ALL
SELECT card_id, unnest(['postcode', 'transaction_dt']), unnest(arg_min([postcode::VARCHAR, transaction_dt], age))
FROM used JOIN @history USING (card_id) JOIN known USING (postcode)
WHERE last_ts IS NULL OR (last_postcode IN (SELECT postcode FROM known)) IS NOT TRUE
GROUP BY card_id
