-- Runs of consecutive snapshots that agree on an account's owner and status.
WITH snapshots AS (
    SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS snapshot_no,
        lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date
    FROM (SELECT DISTINCT ingest_date::DATE AS snapshot_date FROM raw_accounts)
), runs AS (
    SELECT *, snapshot_no - row_number() OVER (
        PARTITION BY account_id, customer_id, account_status ORDER BY snapshot_no
    ) AS run
    FROM account_sightings JOIN snapshots USING (snapshot_date)
)
SELECT account_id, min(snapshot_date) AS valid_from,
    CASE WHEN count(next_date) = count(*) THEN max(next_date) END AS valid_to,
    customer_id, account_status AS status, count(next_date) < count(*) AS is_current
FROM runs
GROUP BY account_id, customer_id, account_status, run
