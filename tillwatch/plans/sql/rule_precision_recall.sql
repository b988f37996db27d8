SELECT reason, status,
       count(*) AS n_txns,
       count(txn_seq) AS n_charged_back,
       sum(if(txn_seq IS NULL, 0, amount))::BIGINT AS charged_back_amount,
       count(txn_seq) / count(*) AS hit_rate,
       count(txn_seq) / nullif(sum(count(txn_seq)) OVER (), 0) AS chargeback_share
FROM @verdicts LEFT JOIN @disputed ON txn_seq = seq
GROUP BY reason, status
