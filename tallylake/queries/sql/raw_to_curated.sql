-- Monthly totals by segment over the freshly loaded transactions, accounts and customers.
SELECT year, month, segment, count(DISTINCT customer_id) AS customers, count(*) AS txn_count,
    coalesce(sum(amount) FILTER (txn_type = 'DEBIT'), 0)::DECIMAL(22, 2) AS total_debit,
    coalesce(sum(amount) FILTER (txn_type <> 'DEBIT'), 0)::DECIMAL(22, 2) AS total_credit
FROM load_transactions
JOIN load_accounts USING (account_id)
JOIN load_customers USING (customer_id)
GROUP BY year, month, segment
