SELECT seq, card_id, status, reason, prior_postcode, prior_ts,
       CASE reason WHEN 'low_score' THEN score
                   WHEN 'over_ucl' THEN amount
                   WHEN 'too_fast' THEN km / nullif(abs(epoch(event_ts) - epoch(prior_ts)), 0) END AS observed,
       CASE reason WHEN 'low_score' THEN min_score
                   WHEN 'over_ucl' THEN ucl
                   WHEN 'too_fast' THEN max_speed END AS threshold
FROM @verdicts
