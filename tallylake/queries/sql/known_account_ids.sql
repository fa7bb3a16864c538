-- Every delivered account id, its snapshots, and whether no open row lists it.
SELECT account_id, min(ingest_date) AS first_snapshot, max(ingest_date) AS last_snapshot,
    count(*) FILTER (status = 'OPEN') = 0 AS late
FROM raw_accounts WHERE account_id IS NOT NULL
GROUP BY account_id
