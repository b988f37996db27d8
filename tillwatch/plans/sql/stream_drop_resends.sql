SELECT min(seq) AS seq, card_id, member_id, amount, pos_id, postcode, transaction_dt FROM @decoded GROUP BY ALL
