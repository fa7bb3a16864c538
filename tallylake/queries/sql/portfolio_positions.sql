-- Cumulative units and cost per customer, product and day.
SELECT customer_id, product, trade_date, sum(units)::BIGINT AS units_bought,
    (sum(sum(units)) OVER to_date)::BIGINT AS units_held,
    (sum(sum(units * price::DECIMAL(24, 2))) OVER to_date)::DECIMAL(33, 2) AS total_invested,
    total_invested::DOUBLE / units_held AS avg_cost
FROM stored_investments
GROUP BY customer_id, product, trade_date
WINDOW to_date AS (PARTITION BY customer_id, product ORDER BY trade_date)
