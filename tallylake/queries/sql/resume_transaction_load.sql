-- Every batch after a load that was stopped at its second pending batch and then restarted.
WITH finished AS (
    SELECT DISTINCT ingest_date FROM load_state WHERE job = 'transactions'
), pending AS (
    SELECT ingest_date FROM raw_transactions EXCEPT SELECT ingest_date FROM finished
), recorded AS (
    SELECT ingest_date, 'earlier' AS recorded_by FROM finished
    UNION ALL
    SELECT ingest_date,
        CASE WHEN row_number() OVER (ORDER BY ingest_date) = 1 AND count(*) OVER () > 1
            THEN 'first_run' ELSE 'restart' END
    FROM pending
)
SELECT ingest_date, recorded_by, count(txn_id) AS stored_rows,
    coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_amount
FROM recorded LEFT JOIN load_transactions USING (ingest_date)
GROUP BY ingest_date, recorded_by
