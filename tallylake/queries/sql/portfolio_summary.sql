-- Holdings per customer and product. The mean goes half up to millionths and then to cents.
SELECT customer_id, segment, product, count(*) AS num_trades, sum(units)::BIGINT AS total_units,
    sum(units * price::DECIMAL(24, 2))::DECIMAL(33, 2) AS total_invested,
    (((((sum(price) * 2000000)::HUGEINT + count(*)) // (2 * count(*)) + 5000) // 10000)::BIGINT
        * 0.01)::DECIMAL(13, 2) AS avg_price
FROM stored_investments JOIN stored_customers USING (customer_id)
GROUP BY customer_id, segment, product
