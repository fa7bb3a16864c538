-- The ten highest spenders of all time.
SELECT customer_id, segment, sum(debit)::DECIMAL(22, 2) AS total_spend, count(*) AS txns
FROM fact_flows
GROUP BY customer_id, segment
ORDER BY total_spend DESC, customer_id
LIMIT 10
