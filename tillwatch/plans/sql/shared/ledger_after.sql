-- The ledger after the verdicts in the caller's table judged.
SELECT ledger_key, member_id, transaction_dt, amount, card_id, pos_id, postcode, status
FROM (SELECT * FROM txn_ledger UNION ALL BY NAME SELECT * FROM judged WHERE status <> 'UNSCORED')
QUALIFY row_number() OVER (PARTITION BY ledger_key ORDER BY seq DESC NULLS LAST) = 1
