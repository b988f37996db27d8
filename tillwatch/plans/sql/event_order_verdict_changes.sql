WITH queue AS (SELECT *, row_number() OVER (ORDER BY event_ts, seq) AS position FROM @payments),
     seeds AS @profiles,
     settings AS @usual_limits
SELECT seq, a.card_id, a.status AS arrival_status, a.reason AS arrival_reason,
       e.status AS event_status, e.reason AS event_reason
FROM @verdicts a JOIN @judge e USING (seq)
WHERE a.reason <> e.reason
