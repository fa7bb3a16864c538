-- The stored rows, plus the earliest pending row of each id and month that is not stored.
SELECT * FROM stored_transactions
UNION ALL
SELECT * FROM pending_transactions ANTI JOIN stored_transactions USING (txn_id, year, month)
QUALIFY row_number() OVER (PARTITION BY txn_id, year, month ORDER BY ingest_date) = 1
