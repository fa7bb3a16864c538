-- How much does the average active customer of each segment spend?
SELECT *, double(round(total_spend / customers, 2)) AS spend_per_customer
FROM (
    SELECT segment, count(DISTINCT customer_id) AS customers,
        sum(total_debit)::DECIMAL(22, 2) AS total_spend
    FROM monthly_spend_by_customer
    GROUP BY ALL
)
ORDER BY spend_per_customer DESC, segment NULLS LAST
