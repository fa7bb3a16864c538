-- Rejects per batch and reason.
WITH kept AS (
    SELECT *, count(*) OVER (PARTITION BY ingest_date) AS batch_size
    FROM parsed_transactions WHERE copy_no = 1
)
SELECT ingest_date, reject_reason, count(*) AS rejected, count(DISTINCT source_file) AS files,
    count(*) / batch_size AS share_of_batch
FROM kept WHERE reject_reason IS NOT NULL
GROUP BY ingest_date, reject_reason, batch_size
