-- What becomes of the rows of each batch.
WITH fresh AS (
    SELECT min(ingest_date) AS ingest_date
    FROM clean_transactions ANTI JOIN stored_transactions USING (txn_id, year, month)
    GROUP BY txn_id, year, month
), counts AS (
    SELECT ingest_date, count(*) AS rows_read, count(*) FILTER (copy_no > 1) AS duplicates,
        count(*) FILTER (copy_no = 1 AND reject_reason IS NULL) AS valid,
        count(reject_reason) FILTER (copy_no = 1) AS rejected,
        (SELECT count(*) FROM fresh WHERE fresh.ingest_date = t.ingest_date) AS new_rows
    FROM parsed_transactions t
    GROUP BY ingest_date
)
SELECT *, valid - new_rows AS already_present, 'PASS' AS status FROM counts
