-- Bytes beyond ASCII can only stand inside strings that no rule reads, so each is replaced by a question mark.
WITH records AS MATERIALIZED (
         SELECT *, row_number() OVER (ORDER BY arrived_at, partition_no, msg_offset) AS seq,
                decode(regexp_replace(msg_value::VARCHAR, '\\x[89A-F].', '?', 'g')::BLOB) AS payload
         FROM (
             SELECT *, max(msg_ts) OVER (PARTITION BY partition_no ORDER BY msg_offset) AS arrived_at
             FROM (SELECT DISTINCT partition_no, msg_offset, msg_ts, msg_value FROM topic_records WHERE topic = 'payments')
         )
     ),
     screened AS (
         WITH pos_messages AS (SELECT seq, arrived_at, payload FROM records)
         SELECT seq, card_id, amount, event_ts, status, reason FROM @live_verdicts
         UNION ALL BY NAME
         SELECT seq, 'REJECTED' AS status, refusal AS reason FROM @checked WHERE refusal IS NOT NULL
     )
SELECT partition_no, msg_offset, card_id, amount, event_ts, status, reason FROM records JOIN screened USING (seq)
