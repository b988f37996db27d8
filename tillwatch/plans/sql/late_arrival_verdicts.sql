SELECT seq, card_id, event_ts, status, reason,
       (epoch(max(event_ts) OVER (PARTITION BY card_id ORDER BY seq)) - epoch(event_ts))::BIGINT AS behind_s,
       coalesce(status = 'GENUINE' AND event_ts < prior_ts, false) AS rewound_state
FROM @verdicts
QUALIFY behind_s > 0
