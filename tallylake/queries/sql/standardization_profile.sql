-- How many texts of each batch and field standardization changes, and how many spellings it merges.
WITH fields AS (
    SELECT ingest_date, unnest(['txn_type', 'category', 'merchant']) AS field,
        unnest([txn_type, category, merchant]) AS delivered,
        unnest([typed_type, typed_category, typed_merchant]) AS standardized
    FROM parsed_transactions
)
SELECT ingest_date, field, count(*) AS filled,
    count(*) FILTER (delivered <> standardized) AS changed,
    count(DISTINCT delivered) AS spellings_before, count(DISTINCT standardized) AS spellings_after
FROM fields WHERE delivered IS NOT NULL
GROUP BY ingest_date, field
