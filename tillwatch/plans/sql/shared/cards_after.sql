-- The card table after the verdicts in the caller's table judged.
SELECT card_id, c.score, c.ucl,
       coalesce(v.postcode::VARCHAR, c.postcode) AS postcode,
       coalesce(v.transaction_dt, c.transaction_dt) AS transaction_dt
FROM card_lookup c
LEFT JOIN (SELECT DISTINCT ON (card_id) * FROM judged WHERE status = 'GENUINE' ORDER BY seq DESC) v USING (card_id)
