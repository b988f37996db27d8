WITH RECURSIVE hot AS MATERIALIZED (
    SELECT postcode, point, count(*) FILTER (status = 'FRAUD') AS n_fraud, count(*) AS n
    FROM txn_ledger JOIN @places USING (postcode)
    WHERE status IN ('GENUINE', 'FRAUD')
    GROUP BY postcode, point
    QUALIFY n_fraud >= 2 AND n_fraud * sum(n) OVER () > n * sum(n_fraud) OVER ()
), neighbours AS MATERIALIZED (
    SELECT a.postcode, b.postcode AS neighbour
    FROM hot a
    JOIN hot b ON 111.18957696 * degrees(2 * asin(list_distance(a.point, b.point) / nextafter(2::DOUBLE, 3))) <= 25
), reach AS (
    SELECT postcode AS origin, postcode FROM hot
    UNION
    SELECT origin, neighbour FROM reach JOIN neighbours USING (postcode)
)
SELECT postcode, n_fraud, hotspot_id,
       count(*) OVER hotspot AS hotspot_postcodes,
       (sum(n_fraud) OVER hotspot)::BIGINT AS hotspot_fraud
FROM (SELECT postcode, min(origin) AS hotspot_id FROM reach GROUP BY postcode) JOIN hot USING (postcode)
WINDOW hotspot AS (PARTITION BY hotspot_id)
