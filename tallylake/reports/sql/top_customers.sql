-- Which ten customers have spent the most of all time? Ties go to the smaller id.
SELECT customer_id, segment, sum(total_debit)::DECIMAL(22, 2) AS total_spend, sum(txn_count) AS txns
FROM monthly_spend_by_customer
GROUP BY ALL
ORDER BY total_spend DESC, customer_id
LIMIT 10
