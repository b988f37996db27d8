WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT card_id, pos_id, bool_or(seq IN @disputed) OVER (PARTITION BY card_id) AS is_victim
    FROM card_txns
    WHERE card_id IS NOT NULL AND pos_id IS NOT NULL
), spread AS (
    SELECT DISTINCT card_id, is_victim, is_victim::DOUBLE AS risk, 0 AS step FROM links
    UNION ALL
    SELECT card_id, is_victim, 0.15 * is_victim::DOUBLE + 0.85 * avg(terminal_risk), step + 1
    FROM (
        SELECT links.*, step, avg(risk) OVER (PARTITION BY pos_id) AS terminal_risk
        FROM spread JOIN links USING (card_id)
    )
    WHERE step < 10
    GROUP BY card_id, is_victim, step
)
SELECT card_id, is_victim, risk FROM spread WHERE step = 10
