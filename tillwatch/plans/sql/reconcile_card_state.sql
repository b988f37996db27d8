SELECT card_id,
       CASE WHEN p.card_id IS NULL THEN 'no_profile'
            WHEN e.card_id IS NULL AND last_ts IS NOT NULL THEN 'no_history'
            WHEN e.card_id IS NOT NULL AND (last_ts IS NULL OR last_ts < event_ts) THEN 'profile_behind'
            WHEN last_ts > event_ts THEN 'profile_ahead'
            WHEN last_ts = event_ts AND last_postcode IS DISTINCT FROM postcode THEN 'postcode_differs' END AS finding,
       last_postcode, last_ts, postcode AS ledger_postcode, event_ts AS ledger_ts
FROM @profiles p
FULL JOIN (SELECT DISTINCT ON (card_id) * FROM @history WHERE postcode IS NOT NULL ORDER BY age) e USING (card_id)
WHERE finding IS NOT NULL
