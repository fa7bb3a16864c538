-- The months with rows of a batch that the curated build has not finished.
WITH marked AS (
    SELECT *, ingest_date NOT IN (SELECT ingest_date FROM load_state WHERE job = 'curated') AS due
    FROM stored_transactions
)
SELECT year, month, count(*) AS transactions, count(*) FILTER (due) AS pending_rows,
    string_agg(DISTINCT ingest_date, ',' ORDER BY ingest_date) FILTER (due) AS pending_batches
FROM marked
GROUP BY year, month
HAVING bool_or(due)
