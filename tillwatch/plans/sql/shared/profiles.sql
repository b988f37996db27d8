-- The card table's cells, typed.
SELECT card_id,
       try_cast(regexp_extract(score, '^[+-]?\d+$') AS INT) AS score,
       try_cast(regexp_extract(ucl, '^[+-]?\d+$') AS INT) AS ucl,
       try_cast(regexp_extract(postcode, '^[+-]?\d+$') AS INT) AS last_postcode,
       CASE WHEN regexp_full_match(transaction_dt, '\d\d-\d\d-\d{4} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
             AND transaction_dt[7:10] <> '0000'
            THEN try_strptime(transaction_dt, '%d-%m-%Y %H:%M:%S') END AS last_ts
FROM card_lookup
