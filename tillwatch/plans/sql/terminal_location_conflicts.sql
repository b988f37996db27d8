WITH reports AS (
    SELECT pos_id, postcode, count(*) AS n,
           first(postcode) OVER (PARTITION BY pos_id ORDER BY count(*) DESC, postcode) AS usual_postcode
    FROM card_txns
    WHERE pos_id IS NOT NULL AND postcode IS NOT NULL
    GROUP BY pos_id, postcode
)
SELECT pos_id, count(*) AS n_postcodes, sum(n)::BIGINT AS n_txns, usual_postcode,
       (sum(n) FILTER (r.postcode <> usual_postcode))::BIGINT AS n_elsewhere,
       max(111.18957696 * degrees(2 * asin(list_distance(a.point, b.point) / nextafter(2::DOUBLE, 3))))
           FILTER (r.postcode <> usual_postcode) AS max_km
FROM reports r LEFT JOIN @places a ON a.postcode = usual_postcode LEFT JOIN @places b ON b.postcode = r.postcode
GROUP BY pos_id, usual_postcode
HAVING n_postcodes > 1
