-- Delivered rows per file and outcome.
SELECT ingest_date, source_file, coalesce(reject_reason, 'valid') AS outcome, count(*) AS row_count
FROM parsed_transactions
GROUP BY ingest_date, source_file, reject_reason
