-- The typed profiles after the verdicts in the caller's table judged.
SELECT card_id, p.score, p.ucl,
       coalesce(v.postcode, last_postcode) AS last_postcode,
       coalesce(v.event_ts, last_ts) AS last_ts
FROM @profiles p
LEFT JOIN (SELECT DISTINCT ON (card_id) * FROM judged WHERE status = 'GENUINE' ORDER BY seq DESC) v USING (card_id)
