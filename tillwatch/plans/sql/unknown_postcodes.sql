SELECT postcode,
       coalesce(n_txns, 0) AS n_txns, coalesce(n_terminals, 0) AS n_terminals, coalesce(n_profiles, 0) AS n_profiles
FROM (SELECT postcode, count(*) AS n_txns, count(DISTINCT pos_id) AS n_terminals FROM card_txns GROUP BY ALL)
FULL JOIN (
    SELECT last_postcode AS postcode, count(*) AS n_profiles
    FROM @profiles
    WHERE (score = 0 AND ucl = 0 AND last_postcode = 0) IS NOT TRUE
    GROUP BY ALL
) USING (postcode)
WHERE postcode IS NOT NULL AND postcode NOT IN (SELECT postcode FROM @places)
