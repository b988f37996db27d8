-- Every message with its typed fields and the reason, if any, for refusing it.
SELECT *,
       CASE WHEN seq NOT IN (SELECT seq FROM @objects) THEN 'bad_json'
            WHEN n_present < 6 THEN 'missing_field'
            WHEN list_count([card_id, member_id, amount, pos_id, postcode]) < 5 THEN 'bad_number'
            WHEN event_ts IS NULL THEN 'bad_date' END AS refusal
FROM (
    SELECT seq, arrived_at, payload, transaction_dt,
           list_count([card, member, sum, pos, place, transaction_dt]) AS n_present,
           try_cast(regexp_extract(card, '^[+-]?\d+$') AS BIGINT) AS card_id,
           try_cast(regexp_extract(member, '^[+-]?\d+$') AS BIGINT) AS member_id,
           try_cast(regexp_extract(sum, '^[+-]?\d+$') AS INT) AS amount,
           try_cast(regexp_extract(pos, '^[+-]?\d+$') AS BIGINT) AS pos_id,
           try_cast(regexp_extract(place, '^[+-]?\d+$') AS INT) AS postcode,
           CASE WHEN regexp_full_match(transaction_dt, '\d\d-\d\d-\d{4} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                 AND transaction_dt[7:10] <> '0000'
                THEN try_strptime(transaction_dt, '%d-%m-%Y %H:%M:%S') END AS event_ts
    FROM pos_messages
    LEFT JOIN (
        SELECT seq,
               max(text) FILTER (key = 'card_id') AS card,
               max(text) FILTER (key = 'member_id') AS member,
               max(text) FILTER (key = 'amount') AS sum,
               max(text) FILTER (key = 'pos_id') AS pos,
               max(text) FILTER (key = 'postcode') AS place,
               max(text) FILTER (key = 'transaction_dt') AS transaction_dt
        FROM @fields
        GROUP BY seq
    ) USING (seq)
)
