-- The months of the curated layer after a refresh up to 2026-05-31.
WITH built AS (
    SELECT ingest_date FROM load_state WHERE job = 'curated'
), months AS (
    SELECT year, month, count(*) AS stored,
        bool_or(ingest_date <= '2026-05-31' AND ingest_date NOT IN (FROM built)) AS rebuilt
    FROM stored_transactions
    GROUP BY year, month
), written AS (
    SELECT year, month, customer_id, category, amount
    FROM stored_transactions t
    JOIN months USING (year, month)
    JOIN stored_accounts USING (account_id)
    JOIN stored_customers USING (customer_id)
    WHERE rebuilt OR t.ingest_date IN (FROM built)
)
SELECT year, month, rebuilt, count(amount) AS fact_rows,
    coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_amount,
    count(DISTINCT customer_id) AS customer_rows,
    count(DISTINCT [category]) FILTER (amount IS NOT NULL) AS category_rows,
    CASE WHEN rebuilt THEN stored - count(amount) END AS lost_rows
FROM months LEFT JOIN written USING (year, month)
GROUP BY year, month, rebuilt, stored
HAVING rebuilt OR count(amount) > 0
