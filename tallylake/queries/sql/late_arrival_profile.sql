-- How long after their date the rows of each month arrived.
WITH lags AS (
    SELECT *, (ingest_date::DATE - txn_date)::INTEGER AS days,
        row_number() OVER (PARTITION BY year, month ORDER BY ingest_date::DATE - txn_date) AS place,
        count(*) OVER (PARTITION BY year, month) AS size
    FROM stored_transactions
)
SELECT year, month, count(*) AS txns, count(DISTINCT ingest_date) AS batches,
    max(ingest_date) AS last_ingest_date, count(*) FILTER (days > 7) AS late_txns,
    coalesce(sum(amount) FILTER (days > 7), 0)::DECIMAL(22, 2) AS late_amount,
    max(days) AS max_lag_days, min(days) FILTER (place * 100 >= size * 99) AS p99_lag_days
FROM lags
GROUP BY year, month
