WITH judged AS MATERIALIZED @verdicts,
     new_ledger AS @ledger_after,
     refreshed AS (WITH txn_ledger AS (SELECT * FROM new_ledger) SELECT card_id, ucl FROM @limits),
     seeds AS (
         SELECT p.* REPLACE (coalesce(r.ucl, p.ucl) AS ucl) FROM @profiles_after p LEFT JOIN refreshed r USING (card_id)
     ),
     queue AS (SELECT *, seq AS position FROM @decoded),
     settings AS @usual_limits
SELECT seq, card_id, amount, ucl, status, reason FROM @judge
