WITH states AS (
    SELECT state_name, list(band) FILTER (is_ledger) AS old, list(band) FILTER (NOT is_ledger) AS new
    FROM (
        SELECT is_ledger, postcode, if(amount <= 0, 1, least(greatest(length(amount::VARCHAR), 2), 6)) AS band
        FROM (
            SELECT true AS is_ledger, postcode, amount FROM txn_ledger
            UNION ALL
            SELECT false, postcode, amount FROM card_txns
        )
        WHERE amount IS NOT NULL
    ) JOIN @places USING (postcode)
    GROUP BY state_name
)
SELECT state_name, len(old) AS n_ledger, len(new) AS n_backlog, sum((q - p) * ln(q / p)) AS psi
FROM (
    SELECT *,
           (len([b FOR b IN old IF b = band]) + 1) / (len(old) + 6) AS p,
           (len([b FOR b IN new IF b = band]) + 1) / (len(new) + 6) AS q
    FROM (SELECT *, unnest(range(1, 7)) AS band FROM states)
)
WHERE len(old) > 0 AND len(new) > 0
GROUP BY ALL
