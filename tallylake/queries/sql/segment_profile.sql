-- Spending per customer in each segment.
SELECT segment, count(DISTINCT customer_id) AS customers,
    sum(debit)::DECIMAL(22, 2) AS total_spend,
    round(sum(debit) * 100 / count(DISTINCT customer_id)) / 100 AS spend_per_customer
FROM fact_flows
GROUP BY segment
ORDER BY spend_per_customer DESC, segment
