-- The spending of each tenth of the customers.
WITH ranked AS (
    SELECT sum(debit) AS own, ntile(10) OVER (ORDER BY sum(debit) DESC) AS tenth
    FROM fact_flows
    GROUP BY customer_id
)
SELECT tenth::INTEGER AS decile, count(*) AS customers, sum(own)::DECIMAL(22, 2) AS spend,
    round(sum(own) * 100000 / nullif(sum(sum(own)) OVER () * 100, 0)) / 10 AS pct_of_total
FROM ranked
GROUP BY tenth
ORDER BY tenth
