-- Accounts with a balance that had been idle for 180 days on 2026-06-30.
SELECT a.account_id, customer_id, status, balance, max(txn_date) AS last_txn_date,
    (DATE '2026-06-30' - coalesce(max(txn_date), open_date))::INTEGER AS idle_days
FROM stored_accounts a
LEFT JOIN stored_transactions t ON t.account_id = a.account_id AND txn_date <= '2026-06-30'
GROUP BY a.account_id, customer_id, status, balance, open_date
HAVING idle_days >= 180 AND balance <> 0
