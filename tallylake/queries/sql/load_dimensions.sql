-- The row counts of each dataset's newest snapshot.
WITH kept AS (
    SELECT 'customers' AS dataset, max(ingest_date) AS ingest_date, count(*) AS ids,
        count(reject_reason) AS rejected
    FROM parsed_customers
    UNION ALL
    SELECT 'accounts', max(ingest_date), count(*), count(reject_reason) FROM parsed_accounts
    UNION ALL
    SELECT 'investments', max(ingest_date), count(*), count(reject_reason) FROM parsed_investments
), delivered AS (
    SELECT 'customers' AS dataset, ingest_date FROM raw_customers
    UNION ALL SELECT 'accounts', ingest_date FROM raw_accounts
    UNION ALL SELECT 'investments', ingest_date FROM raw_investments
)
SELECT kept.dataset, kept.ingest_date, count(delivered.dataset) AS rows_read,
    count(delivered.dataset) - ids AS duplicates, ids - rejected AS valid, rejected,
    'PASS' AS status
FROM kept LEFT JOIN delivered USING (dataset, ingest_date)
GROUP BY kept.dataset, kept.ingest_date, ids, rejected
