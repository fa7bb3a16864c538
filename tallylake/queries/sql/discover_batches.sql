-- The batches in the landing folders.
SELECT dataset, ingest_date, count(DISTINCT file_path) AS files, count(*) AS line_count,
    CASE WHEN dataset = 'transactions'
        THEN ingest_date NOT IN (SELECT ingest_date FROM load_state WHERE job = 'transactions')
        ELSE ingest_date = max(ingest_date) OVER (PARTITION BY dataset)
    END AS pending
FROM batch_lines
GROUP BY dataset, ingest_date
