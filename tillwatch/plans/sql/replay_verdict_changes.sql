WITH judged AS MATERIALIZED @live_verdicts,
     queue AS (SELECT *, seq AS position FROM @decoded),
     seeds AS @profiles_after,
     settings AS @usual_limits
SELECT seq, a.card_id, a.status AS first_status, a.reason AS first_reason,
       b.status AS replay_status, b.reason AS replay_reason
FROM judged a JOIN @judge b USING (seq)
WHERE a.reason <> b.reason
