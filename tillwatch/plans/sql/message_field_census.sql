SELECT arrived_at::DATE AS arrival_date,
       key AS field_name,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(type)
            ELSE 'number' END AS json_type,
       count(*) AS n_messages,
       min(seq) AS first_seq,
       key IN ('card_id', 'member_id', 'amount', 'pos_id', 'postcode', 'transaction_dt') AS is_expected
FROM @fields JOIN pos_messages USING (seq)
GROUP BY ALL
