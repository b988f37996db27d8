-- Each card's dated GENUINE entries; age 1 is the latest.
SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY event_ts DESC, ledger_key DESC) AS age
FROM @entries
WHERE status = 'GENUINE' AND card_id IS NOT NULL AND event_ts IS NOT NULL
