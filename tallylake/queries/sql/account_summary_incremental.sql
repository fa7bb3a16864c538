-- Lifetime cash flow per account, and how many of its rows came in batches not built yet.
SELECT f.account_id, count(*) AS txn_count,
    sum(debit)::DECIMAL(22, 2) AS total_debit, sum(credit)::DECIMAL(22, 2) AS total_credit,
    min(f.txn_date) AS first_txn_date, max(f.txn_date) AS last_txn_date,
    count(*) FILTER (
        ingest_date NOT IN (SELECT ingest_date FROM load_state WHERE job = 'curated')
    ) AS added_txns
FROM fact_flows f JOIN stored_transactions USING (txn_id, year, month)
GROUP BY f.account_id
