-- The otherwise valid rows whose account was unknown on the day of their batch.
SELECT ingest_date, txn_id, account_id, typed_date AS txn_date, typed_amount AS amount,
    (SELECT min(a.ingest_date) FROM raw_accounts a WHERE a.account_id = t.account_id) AS released_on
FROM parsed_transactions t
WHERE copy_no = 1 AND account_id IS NOT NULL
    AND coalesce(reject_reason, 'orphan_account') = 'orphan_account'
    AND account_id NOT IN (SELECT account_id FROM stored_accounts)
    AND NOT EXISTS (
        SELECT 1 FROM raw_accounts a
        WHERE a.account_id = t.account_id AND a.ingest_date <= t.ingest_date
    )
