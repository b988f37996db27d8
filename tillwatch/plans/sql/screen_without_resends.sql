WITH messages AS MATERIALIZED (
         SELECT *, min(seq) OVER (PARTITION BY card_id, member_id, amount, pos_id, postcode, transaction_dt) AS first_seq
         FROM @decoded
     ),
     plain AS MATERIALIZED @live_verdicts,
     kept AS MATERIALIZED (
         WITH queue AS (SELECT *, seq AS position FROM messages WHERE seq = first_seq),
              seeds AS @profiles, settings AS @usual_limits
         SELECT * FROM @judge
     ),
     ours AS (WITH judged AS (SELECT * FROM kept) SELECT * FROM @ledger_after),
     theirs AS (WITH judged AS (SELECT * FROM plain) SELECT * FROM @ledger_after)
SELECT m.seq, m.card_id, first_seq, coalesce(k.status, 'DROPPED') AS status, coalesce(k.reason, 'resend') AS reason,
       p.status AS plain_status, p.reason AS plain_reason, o.status AS ledger_status, t.status AS plain_ledger_status,
       (o.ledger_key, o.card_id, o.pos_id, o.postcode, o.status)
           IS DISTINCT FROM (t.ledger_key, t.card_id, t.pos_id, t.postcode, t.status) AS entry_changed
FROM messages m
JOIN plain p ON p.seq = m.seq
LEFT JOIN kept k ON k.seq = m.seq
LEFT JOIN ours o ON o.ledger_key = p.ledger_key
LEFT JOIN theirs t ON t.ledger_key = p.ledger_key
