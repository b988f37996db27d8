SELECT seq, card_id, status, reason, prior_postcode, prior_ts FROM @live_verdicts
UNION ALL BY NAME
SELECT seq, 'REJECTED' AS status, refusal AS reason FROM @checked WHERE refusal IS NOT NULL
