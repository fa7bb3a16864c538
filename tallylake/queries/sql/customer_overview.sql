-- Accounts, cash flow and investments of every customer.
WITH held AS (
    SELECT customer_id, count(*) AS n, sum(balance) AS balance
    FROM stored_accounts GROUP BY customer_id
), moved AS (
    SELECT customer_id, count(*) AS n, sum(debit) AS debit, sum(credit) AS credit,
        max(txn_date) AS last_txn_date
    FROM fact_flows GROUP BY customer_id
), traded AS (
    SELECT customer_id, count(*) AS n, sum(units * price::DECIMAL(24, 2)) AS paid
    FROM stored_investments GROUP BY customer_id
)
SELECT customer_id, segment, coalesce(held.n, 0) AS accounts,
    coalesce(balance, 0)::DECIMAL(24, 2) AS total_balance, coalesce(moved.n, 0) AS txn_count,
    coalesce(debit, 0)::DECIMAL(22, 2) AS total_debit,
    coalesce(credit, 0)::DECIMAL(22, 2) AS total_credit, last_txn_date,
    coalesce(traded.n, 0) AS num_trades, coalesce(paid, 0)::DECIMAL(33, 2) AS total_invested
FROM stored_customers
LEFT JOIN held USING (customer_id)
LEFT JOIN moved USING (customer_id)
LEFT JOIN traded USING (customer_id)
