-- Debits by month and segment in the second half of 2025.
SELECT month, segment, sum(amount)::DECIMAL(22, 2) AS total_spend
FROM fact_debits WHERE txn_date >= '2025-07-01' AND txn_date < '2026-01-01'
GROUP BY month, segment
ORDER BY month, segment
