SELECT ledger_key,
       count(l.ledger_key) > 0 AS in_ledger,
       count(*) AS n_writes,
       count(DISTINCT v.card_id) AS n_cards,
       max(seq) AS winning_seq,
       arg_max(v.status, seq) AS final_status,
       list_unique(list(v.status) || list(l.status)) > 1 AS status_lost
FROM @verdicts v LEFT JOIN txn_ledger l USING (ledger_key)
WHERE v.status <> 'UNSCORED'
GROUP BY ledger_key
HAVING in_ledger OR n_writes > 1
