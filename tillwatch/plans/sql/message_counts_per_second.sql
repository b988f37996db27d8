SELECT date_trunc('second', arrived_at) AS interval_start,
       count(*) AS n_messages, min(seq) AS first_seq, max(seq) AS last_seq
FROM pos_messages
GROUP BY ALL
