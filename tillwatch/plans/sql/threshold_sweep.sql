WITH queue AS (SELECT *, seq AS position FROM @payments),
     seeds AS @profiles,
     settings AS (
         SELECT min_score, unnest([0.125, 0.25, 0.5])::DOUBLE AS max_speed FROM unnest([150, 200, 250]) AS s (min_score)
     )
SELECT min_score,
       (max_speed * 3600)::INT AS max_speed_kmh,
       count(*) FILTER (status = 'GENUINE') AS n_genuine,
       count(*) FILTER (status = 'FRAUD') AS n_fraud,
       count(*) FILTER (status = 'UNSCORED') AS n_unscored,
       count(*) FILTER (reason = 'low_score') AS n_low_score,
       count(*) FILTER (reason = 'too_fast') AS n_too_fast,
       sum(if(status = 'FRAUD', amount, 0))::BIGINT AS fraud_amount,
       count(*) FILTER (status <> usual_status) AS n_changed
FROM settings
LEFT JOIN @judge USING (min_score, max_speed)
LEFT JOIN (SELECT seq, status AS usual_status FROM @verdicts) USING (seq)
GROUP BY ALL
