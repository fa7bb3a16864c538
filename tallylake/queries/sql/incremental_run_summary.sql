-- What the load and the curated refresh find and do, on a first run and on a second.
WITH typed AS (
    SELECT t.ingest_date, strftime(t.txn_date, '%Y-%m') AS label, s.txn_id IS NULL AS added,
        t.ingest_date IN (SELECT ingest_date FROM load_state WHERE job = 'curated') AS built,
        t.account_id IN (
            SELECT account_id FROM stored_accounts JOIN stored_customers USING (customer_id)
        ) AS owned
    FROM load_transactions t LEFT JOIN stored_transactions s USING (txn_id, year, month)
), monthly AS (
    SELECT *, bool_or(NOT built) OVER (PARTITION BY label) AS rebuilt FROM typed
), jobs (job, seen, done, months, grown, present, size) AS (
    SELECT 'transactions', (SELECT list(DISTINCT ingest_date) FROM raw_transactions),
        (SELECT list(DISTINCT ingest_date) FROM load_state WHERE job = 'transactions'),
        list(DISTINCT label) FILTER (added), count(*) FILTER (added),
        (SELECT count(*) FROM pending_transactions) - count(*) FILTER (added), count(*)
    FROM typed
    UNION ALL
    SELECT 'curated', list(DISTINCT ingest_date),
        (SELECT list(DISTINCT ingest_date) FROM load_state WHERE job = 'curated'),
        list(DISTINCT label) FILTER (rebuilt),
        count(*) FILTER (owned AND rebuilt AND (added OR NOT built)), NULL,
        count(*) FILTER (owned AND (rebuilt OR NOT added))
    FROM monthly
), listed AS (
    SELECT * REPLACE (
        coalesce(seen, []) AS seen, coalesce(done, []) AS done, coalesce(months, []) AS months
    ) FROM jobs
)
SELECT 1 AS run, job, list_sort(seen) AS available, list_sort(done) AS finished,
    list_sort([b FOR b IN seen IF NOT list_contains(done, b)]) AS pending,
    list_sort(months) AS affected_months, grown AS new_rows, present AS already_present,
    size AS table_rows
FROM listed
UNION ALL
SELECT 2, job, list_sort(seen), list_sort(list_distinct(seen || done)), [], [], 0, present * 0, size
FROM listed
