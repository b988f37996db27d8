WITH judged AS MATERIALIZED @verdicts,
     merged AS MATERIALIZED @ledger_after,
     reported AS (SELECT * FROM @payments WHERE seq IN (SELECT txn_seq FROM chargebacks)),
     reversed AS MATERIALIZED (
         SELECT DISTINCT ledger_key, card_id, amount, postcode, event_ts
         FROM merged JOIN reported USING (card_id, member_id, amount, pos_id, postcode, transaction_dt)
         WHERE status = 'GENUINE'
     ),
     remaining AS MATERIALIZED (SELECT * FROM merged ANTI JOIN reversed USING (ledger_key)),
     refreshed AS (WITH txn_ledger AS (SELECT * FROM remaining) SELECT card_id, ucl FROM @limits),
     latest AS (
         WITH txn_ledger AS (SELECT * FROM remaining WHERE postcode IS NOT NULL)
         SELECT card_id, postcode, event_ts FROM @history WHERE age = 1
     ),
     affected AS (
         SELECT card_id, ucl, last_postcode, last_ts, count(*) AS n_reversed, sum(amount)::BIGINT AS reversed_amount,
                coalesce(bool_or(postcode = last_postcode AND event_ts = last_ts), false) AS rolled_back
         FROM reversed LEFT JOIN @profiles_after USING (card_id)
         GROUP BY card_id, ucl, last_postcode, last_ts
     )
SELECT a.card_id, n_reversed, reversed_amount, if(p.card_id IS NULL, NULL, coalesce(r.ucl, a.ucl)) AS ucl, rolled_back,
       if(rolled_back, coalesce(l.postcode, p.last_postcode), a.last_postcode) AS last_postcode,
       if(rolled_back, coalesce(l.event_ts, p.last_ts), a.last_ts) AS last_ts
FROM affected a
LEFT JOIN refreshed r ON r.card_id = a.card_id
LEFT JOIN latest l ON l.card_id = a.card_id
LEFT JOIN @profiles p ON p.card_id = a.card_id
