-- Debits by category in the first quarter of 2026.
SELECT category, sum(amount)::DECIMAL(22, 2) AS total_spend, count(*) AS txns
FROM fact_debits WHERE txn_date >= '2026-01-01' AND txn_date < '2026-04-01'
GROUP BY category
ORDER BY total_spend DESC, category
