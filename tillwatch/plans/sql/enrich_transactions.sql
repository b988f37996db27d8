SELECT seq, card_id, t.postcode, c.card_id IS NOT NULL AS has_profile, score, ucl, last_postcode, last_ts,
       a.lat AS last_lat, a.lon AS last_lon, b.lat, b.lon
FROM card_txns t
LEFT JOIN @profiles c USING (card_id)
LEFT JOIN @places a ON a.postcode = last_postcode
LEFT JOIN @places b ON b.postcode = t.postcode
