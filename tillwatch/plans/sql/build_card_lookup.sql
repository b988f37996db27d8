SELECT card_id, coalesce(number, 0) AS score, coalesce(ucl, 0) AS ucl, coalesce(postcode, 0) AS last_postcode,
       event_ts AS last_ts
FROM (SELECT card_id FROM @history UNION SELECT card_id FROM lookup_puts)
LEFT JOIN @limits USING (card_id)
LEFT JOIN (SELECT DISTINCT ON (card_id) * FROM @history WHERE postcode IS NOT NULL ORDER BY age) USING (card_id)
LEFT JOIN (
    SELECT DISTINCT ON (card_id) * FROM @writes WHERE qualifier = 'score' ORDER BY written_at DESC, put_id DESC
) USING (card_id)
