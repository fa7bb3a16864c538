-- The ten highest spenders from October 2025 to June 2026.
SELECT customer_id, sum(amount)::DECIMAL(22, 2) AS total_spend
FROM fact_debits WHERE txn_date >= '2025-10-01' AND txn_date < '2026-07-01'
GROUP BY customer_id
ORDER BY total_spend DESC, customer_id
LIMIT 10
