SELECT card_id,
       min(seq) FILTER (reason = 'new_card') AS first_seq,
       count(*) FILTER (reason = 'new_card') AS n_unchecked,
       sum(if(reason = 'new_card', amount, 0))::BIGINT AS unchecked_amount,
       count(*) FILTER (reason = 'low_score') AS n_locked_out,
       sum(if(reason = 'low_score', amount, 0))::BIGINT AS locked_amount
FROM @verdicts
GROUP BY card_id
HAVING n_unchecked > 0
