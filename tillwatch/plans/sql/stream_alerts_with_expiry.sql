WITH clocked AS MATERIALIZED (
         SELECT *, epoch(event_ts) - epoch(date_trunc('second', max(arrived_at) OVER (ORDER BY seq))) AS lead_s
         FROM @decoded
     ),
     kept AS (SELECT * FROM clocked WHERE abs(lead_s) <= 3600),
     paused AS (
         SELECT *, epoch(event_ts) - lag(epoch(event_ts)) OVER (PARTITION BY card_id ORDER BY event_ts) AS pause FROM kept
     )
SELECT if(lead_s < 0, 'late', 'ahead') AS row_kind, seq AS first_seq, card_id, event_ts AS start_ts, event_ts AS end_ts,
       1::BIGINT AS n_txns, amount::BIGINT AS total_amount, 1::BIGINT AS n_postcodes
FROM clocked
WHERE abs(lead_s) > 3600
UNION ALL
SELECT 'alert', min(seq), card_id, opens, opens + INTERVAL 10 MINUTES, count(*), sum(amount)::BIGINT,
       count(DISTINCT postcode)
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTES, event_ts) - to_minutes(unnest([0, 5])) AS opens FROM kept)
GROUP BY card_id, opens
HAVING count(*) >= 4
UNION ALL
SELECT 'session', min(seq), card_id, min(event_ts), max(event_ts), count(*), sum(amount)::BIGINT,
       count(DISTINCT postcode)
FROM (SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY card_id ORDER BY event_ts) AS session FROM paused)
GROUP BY card_id, session
