-- The clean rows of the batches that the load has not finished.
SELECT * FROM clean_transactions
WHERE ingest_date NOT IN (SELECT ingest_date FROM load_state WHERE job = 'transactions')
