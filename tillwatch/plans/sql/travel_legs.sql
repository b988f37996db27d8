SELECT seq, card_id, prev_seq, elapsed_s,
       111.18957696 * degrees(2 * asin(list_distance(prev_point, point) / nextafter(2::DOUBLE, 3))) AS distance_km,
       distance_km / nullif(elapsed_s, 0) AS speed_km_s,
       distance_km > 0.25 * elapsed_s AS too_fast
FROM (
    SELECT seq, card_id, point, lag(seq) OVER card AS prev_seq, lag(point) OVER card AS prev_point,
           (epoch(event_ts) - lag(epoch(event_ts)) OVER card)::BIGINT AS elapsed_s
    FROM @payments LEFT JOIN @places USING (postcode)
    WINDOW card AS (PARTITION BY card_id ORDER BY event_ts, seq)
)
WHERE prev_seq IS NOT NULL
