-- The same top ten, where customers without a debit compete with 0.
SELECT customer_id, sum(debit)::DECIMAL(22, 2) AS total_spend
FROM fact_flows WHERE txn_date >= '2025-10-01' AND txn_date < '2026-07-01'
GROUP BY customer_id
ORDER BY total_spend DESC, customer_id
LIMIT 10
