-- The row counts that a load records for each pending batch.
WITH added AS (
    SELECT min(ingest_date) AS ingest_date
    FROM pending_transactions ANTI JOIN stored_transactions USING (txn_id, year, month)
    GROUP BY txn_id, year, month
)
SELECT ingest_date, rows_read, duplicates, valid, rejected,
    (SELECT count(*) FROM added WHERE added.ingest_date = b.ingest_date) AS new_rows
FROM batch_reconciliation b
WHERE ingest_date NOT IN (SELECT ingest_date FROM load_state WHERE job = 'transactions')
