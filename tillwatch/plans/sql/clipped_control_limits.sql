WITH RECURSIVE remaining AS (
    SELECT card_id, amount, 0 AS clippings FROM txn_ledger WHERE status = 'GENUINE' AND card_id IS NOT NULL
    UNION ALL
    SELECT card_id, amount, clippings + 1
    FROM (
        SELECT *, (n * amount - s) * abs(n * amount - s) > 9 * (n * q - s * s) AS is_above
        FROM (
            SELECT *, count(*) OVER card AS n, sum(amount) OVER card AS s, sum(amount::HUGEINT * amount) OVER card AS q
            FROM remaining
            WINDOW card AS (PARTITION BY card_id)
        )
    )
    QUALIFY bool_or(is_above) OVER (PARTITION BY card_id) AND NOT is_above
)
SELECT card_id, min(n) AS n_kept, max(n) - min(n) AS n_dropped, max(clippings) AS n_rounds,
       arg_max(bound, clippings) AS ucl
FROM (
    SELECT card_id, clippings, count(*) AS n, avg(amount) + 3 * stddev_pop(amount) AS bound FROM remaining GROUP BY ALL
)
GROUP BY card_id
