SELECT 200 AS min_score, 0.25::DOUBLE AS max_speed
