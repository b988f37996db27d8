SELECT card_id, coalesce(n_used, 0) AS n_used, p.ucl AS old_ucl, coalesce(l.ucl, p.ucl) AS ucl
FROM @profiles p LEFT JOIN @limits l USING (card_id)
