-- The figures that both layouts of the fact table share.
SELECT unnest(['partitioned', 'flat']) AS layout, count(*) AS row_count,
    count(DISTINCT year * 12 + month) AS months,
    coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_amount,
    min(txn_date) AS first_txn_date, max(txn_date) AS last_txn_date
FROM fact_transactions
