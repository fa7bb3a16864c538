-- Runs of three or more consecutive months with the same debit.
WITH runs AS (
    SELECT *, year * 12 + month - dense_rank() OVER (
        PARTITION BY account_id, merchant, amount ORDER BY year, month
    ) AS run
    FROM stored_transactions WHERE txn_type = 'DEBIT' AND merchant IS NOT NULL
)
SELECT account_id, merchant, amount, min(txn_date) AS first_txn_date,
    max(txn_date) AS last_txn_date, count(DISTINCT year * 12 + month)::INTEGER AS months,
    count(*) AS payments
FROM runs
GROUP BY account_id, merchant, amount, run
HAVING count(DISTINCT year * 12 + month) >= 3
