-- The stored transactions of known accounts and customers, with the attributes of both.
SELECT txn_id, customer_id, account_id, txn_date, amount, txn_type, category, merchant,
    account_type, status AS account_status, segment, city, year, month
FROM stored_transactions
JOIN stored_accounts USING (account_id)
JOIN stored_customers USING (customer_id)
