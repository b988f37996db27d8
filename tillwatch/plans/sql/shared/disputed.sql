-- The seq of every payment that a report names.
SELECT DISTINCT txn_seq FROM chargebacks WHERE txn_seq IS NOT NULL
