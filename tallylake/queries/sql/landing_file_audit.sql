-- The header and the line widths of every transaction file.
SELECT file_path, ingest_date,
    count(*) FILTER (
        is_header AND line_text = 'txn_id,account_id,txn_date,amount,txn_type,category,merchant'
    ) = 1 AS header_ok,
    count(*) FILTER (NOT blank AND NOT is_header) AS data_lines,
    count(*) FILTER (blank) AS blank_lines,
    count(*) FILTER (NOT blank AND NOT is_header AND len(fields) < 7) AS short_lines,
    count(*) FILTER (NOT blank AND NOT is_header AND len(fields) > 7) AS long_lines
FROM transaction_file_lines
GROUP BY file_path, ingest_date
