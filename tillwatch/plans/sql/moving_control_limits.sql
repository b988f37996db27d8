SELECT ledger_key, card_id, len(amounts)::INT AS n_used, list_avg(amounts) AS moving_avg,
       list_stddev_pop(amounts) AS moving_sd, moving_avg + 3 * moving_sd AS ucl
FROM (SELECT *, list(amount) OVER (PARTITION BY card_id ORDER BY age DESC ROWS 9 PRECEDING) AS amounts FROM @history)
