-- The stored rows without a known account or customer, per month and account.
SELECT year, month, account_id, a.customer_id,
    CASE WHEN a.customer_id IS NULL THEN 'missing_account' ELSE 'missing_customer' END AS cause,
    count(*) AS lost_rows, sum(amount)::DECIMAL(22, 2) AS lost_amount
FROM stored_transactions
LEFT JOIN stored_accounts a USING (account_id)
LEFT JOIN stored_customers c ON c.customer_id = a.customer_id
WHERE c.customer_id IS NULL
GROUP BY year, month, account_id, a.customer_id
