-- Every batch after a load, and a second one of the delivered batches that had counted as finished.
WITH started AS (
    SELECT ingest_date FROM load_state WHERE job = 'transactions'
), reloaded AS (
    SELECT * FROM clean_transactions ANTI JOIN load_transactions USING (txn_id, year, month)
    WHERE ingest_date IN (SELECT * FROM started)
    QUALIFY row_number() OVER (PARTITION BY txn_id, year, month ORDER BY ingest_date) = 1
), final AS (
    SELECT t.ingest_date, t.amount, s.txn_id IS NULL AS added
    FROM (SELECT * FROM load_transactions UNION ALL SELECT * FROM reloaded) t
    LEFT JOIN stored_transactions s USING (txn_id, year, month)
), listed AS (
    SELECT * FROM started UNION SELECT ingest_date FROM raw_transactions
)
SELECT ingest_date, (row_number() OVER (ORDER BY ingest_date))::INTEGER AS position,
    CASE WHEN ingest_date NOT IN (SELECT ingest_date FROM raw_transactions) THEN 0
        WHEN ingest_date IN (SELECT * FROM started) THEN 2 ELSE 1 END AS loaded_in,
    count(*) FILTER (added) AS added_rows,
    coalesce(sum(amount) FILTER (added), 0)::DECIMAL(22, 2) AS added_amount,
    count(added) AS stored_rows
FROM listed LEFT JOIN final USING (ingest_date)
GROUP BY ingest_date
