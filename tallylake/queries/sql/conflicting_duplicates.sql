-- The ids with more than one version in a batch.
SELECT ingest_date, txn_id, count(*) AS copies,
    count(DISTINCT [account_id, txn_date, amount, txn_type, category, merchant]) AS versions,
    concat_ws(',',
        CASE WHEN count(DISTINCT [account_id]) > 1 THEN 'account_id' END,
        CASE WHEN count(DISTINCT [txn_date]) > 1 THEN 'txn_date' END,
        CASE WHEN count(DISTINCT [amount]) > 1 THEN 'amount' END,
        CASE WHEN count(DISTINCT [txn_type]) > 1 THEN 'txn_type' END,
        CASE WHEN count(DISTINCT [category]) > 1 THEN 'category' END,
        CASE WHEN count(DISTINCT [merchant]) > 1 THEN 'merchant' END
    ) AS differing_columns
FROM raw_transactions WHERE txn_id IS NOT NULL
GROUP BY ingest_date, txn_id
HAVING versions > 1
