SELECT seq, card_id, member_id, holder_id, holder_entries
FROM card_txns
JOIN (
    SELECT card_id, member_id AS holder_id, count(*) AS holder_entries
    FROM txn_ledger
    WHERE status = 'GENUINE'
    GROUP BY card_id, member_id
    QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY count(*) DESC, member_id) = 1
) USING (card_id)
WHERE member_id <> holder_id
