-- Each clean transaction with the latest sighting of its account up to its date.
SELECT ingest_date, txn_id, t.account_id, txn_date, snapshot_date, account_status
FROM clean_transactions t
ASOF LEFT JOIN account_sightings s ON t.account_id = s.account_id AND txn_date >= snapshot_date
