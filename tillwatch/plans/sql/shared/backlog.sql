-- Every backlog row with its event time and whether it has all six fields.
SELECT *,
       list_count([card_id, member_id, amount, pos_id, postcode, length(transaction_dt)]) = 6 AS is_complete,
       CASE WHEN regexp_full_match(transaction_dt, '\d\d-\d\d-\d{4} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
             AND transaction_dt[7:10] <> '0000'
            THEN try_strptime(transaction_dt, '%d-%m-%Y %H:%M:%S') END AS event_ts
FROM card_txns
