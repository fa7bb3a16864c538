-- The table after each id's newest pending row has replaced whatever differed from it.
WITH winners AS (
    SELECT * FROM pending_transactions
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingest_date DESC) = 1
), actions AS (
    SELECT w.txn_id,
        CASE
            WHEN count(s.txn_id) = 0 THEN 'insert'
            WHEN count(s.txn_id) = 1 AND bool_and(
                s.account_id = w.account_id AND s.txn_date = w.txn_date AND s.amount = w.amount
                AND s.txn_type IS NOT DISTINCT FROM w.txn_type
                AND s.category IS NOT DISTINCT FROM w.category
                AND s.merchant IS NOT DISTINCT FROM w.merchant
            ) THEN 'unchanged'
            ELSE 'update'
        END AS action
    FROM winners w LEFT JOIN stored_transactions s ON s.txn_id = w.txn_id
    GROUP BY w.txn_id
)
SELECT s.*, coalesce(a.action, 'kept') AS action
FROM stored_transactions s LEFT JOIN actions a ON a.txn_id = s.txn_id
WHERE a.action IS DISTINCT FROM 'update'
UNION ALL
SELECT w.*, a.action FROM winners w JOIN actions a ON a.txn_id = w.txn_id
WHERE a.action <> 'unchanged'
