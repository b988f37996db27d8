-- Every rule's own answer against the stored profiles.
SELECT seq, card_id,
       c.card_id IS NULL AS unknown_card,
       coalesce(score = 0 AND ucl = 0 AND last_postcode = 0, false) AS new_card,
       score IS NULL OR ucl IS NULL OR last_postcode IS NULL OR last_ts IS NULL AS bad_profile,
       score < 200 AS low_score,
       amount > ucl AS over_ucl,
       111.18957696 * degrees(2 * asin(list_distance(a.point, b.point) / nextafter(2::DOUBLE, 3)))
           > 0.25 * abs(epoch(event_ts) - epoch(last_ts)) AS too_fast
FROM @payments p
LEFT JOIN @profiles c USING (card_id)
LEFT JOIN @places a ON a.postcode = last_postcode
LEFT JOIN @places b ON b.postcode = p.postcode
