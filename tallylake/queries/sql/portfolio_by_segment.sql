-- Products ranked by money invested within each segment.
WITH products AS (
    SELECT segment, product, count(DISTINCT customer_id) AS investors, count(*) AS trades,
        sum(units * price::DECIMAL(24, 2)) AS invested
    FROM stored_investments JOIN stored_customers USING (customer_id)
    GROUP BY segment, product
)
SELECT *, (rank() OVER (PARTITION BY segment ORDER BY invested DESC))::INTEGER AS rank_in_segment
FROM products
ORDER BY segment, rank_in_segment, product
