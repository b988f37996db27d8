WITH latest AS (
    SELECT card_id, map(list(qualifier), list(cell_value)) AS cells
    FROM (SELECT DISTINCT ON (card_id, qualifier) * FROM @writes ORDER BY written_at DESC, put_id DESC)
    GROUP BY card_id
)
SELECT card_id,
       if(map_contains(cells, 'score'), cells['score'], score) AS score,
       if(map_contains(cells, 'ucl'), cells['ucl'], ucl) AS ucl,
       if(map_contains(cells, 'postcode'), cells['postcode'], postcode) AS postcode,
       if(map_contains(cells, 'transactiondt'), cells['transactiondt'], transaction_dt) AS transaction_dt
FROM card_lookup FULL JOIN latest USING (card_id)
