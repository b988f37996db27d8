WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT card_id, pos_id FROM card_txns WHERE card_id IS NOT NULL AND pos_id IS NOT NULL AND seq IN @disputed
), reach AS (
    SELECT card_id AS origin, card_id FROM links
    UNION
    SELECT origin, links.card_id
    FROM (SELECT DISTINCT origin, pos_id FROM reach JOIN links USING (card_id)) JOIN links USING (pos_id)
), rings AS (
    SELECT card_id, min(origin) AS ring_id FROM reach GROUP BY card_id
)
SELECT DISTINCT card_id, ring_id,
       count(DISTINCT card_id) OVER ring AS ring_cards,
       count(DISTINCT pos_id) OVER ring AS ring_terminals
FROM rings JOIN links USING (card_id)
WINDOW ring AS (PARTITION BY ring_id)
