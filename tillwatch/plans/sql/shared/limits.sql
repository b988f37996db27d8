-- Each card's limit: the greatest whole number that isn't above the mean plus three deviations of its last ten.
SELECT card_id, n::INT AS n_used, last_ts, least(max(candidate), 2147483647)::INT AS ucl
FROM (
    SELECT card_id, count(*) AS n, max(event_ts) AS last_ts, sum(amount) AS s, sum(amount::HUGEINT * amount) AS q,
           floor(avg(amount) + 3 * stddev_pop(amount))::HUGEINT + unnest([-1, 0, 1]) AS candidate
    FROM @history
    WHERE age <= 10
    GROUP BY card_id
)
WHERE n * candidate <= s OR (n * candidate - s) * (n * candidate - s) <= 9 * (n * q - s * s)
GROUP BY ALL
