WITH numbered AS (
    SELECT *, count(*) FILTER (status = 'GENUINE') OVER earlier AS genuine_before
    FROM @entries
    WHERE card_id IS NOT NULL AND event_ts IS NOT NULL AND status IN ('GENUINE', 'FRAUD')
    WINDOW earlier AS (PARTITION BY card_id ORDER BY event_ts, ledger_key ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW)
), tests AS (
    SELECT window_size, t.status,
           window_size * t.amount::HUGEINT - sum(g.amount) AS excess,
           window_size * sum(g.amount::HUGEINT * g.amount) - sum(g.amount) * sum(g.amount) AS scatter
    FROM (SELECT *, unnest([5, 10, 20]) AS window_size FROM numbered) t
    JOIN numbered g
      ON g.card_id = t.card_id AND g.status = 'GENUINE'
     AND g.genuine_before BETWEEN t.genuine_before - window_size AND t.genuine_before - 1
    WHERE t.genuine_before >= window_size
    GROUP BY t.ledger_key, window_size, t.status, t.amount
)
SELECT window_size, factor,
       count(*) FILTER (status = 'GENUINE') AS genuine_tested,
       count(*) FILTER (status = 'GENUINE' AND excess * abs(excess) > factor * factor * scatter) AS genuine_breaches,
       count(*) FILTER (status = 'FRAUD') AS fraud_tested,
       count(*) FILTER (status = 'FRAUD' AND excess * abs(excess) > factor * factor * scatter) AS fraud_breaches
FROM (SELECT window_size, unnest([2, 3, 4]) AS factor FROM unnest([5, 10, 20]) AS s (window_size))
LEFT JOIN tests USING (window_size)
GROUP BY ALL
