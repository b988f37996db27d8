SELECT seq, card_id, if(has_history, 'FRAUD', status) AS status, if(has_history, 'fraud_history', reason) AS reason
FROM (
    SELECT *,
           card_id IN (SELECT card_id FROM txn_ledger WHERE status = 'FRAUD')
           OR bool_or(status = 'FRAUD') OVER earlier AS has_history
    FROM @live_verdicts
    WINDOW earlier AS (PARTITION BY card_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
