-- The fields of every data line of the transaction files.
SELECT fields[1] AS txn_id, fields[2] AS account_id, fields[3] AS txn_date, fields[4] AS amount,
    fields[5] AS txn_type, fields[6] AS category, fields[7] AS merchant,
    file_path AS source_file, ingest_date
FROM transaction_file_lines WHERE NOT blank AND NOT is_header
