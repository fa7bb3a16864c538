-- The lines of the transaction files, split into fields, with the header marked.
SELECT *,
    line_no = min(line_no) FILTER (NOT blank) OVER (PARTITION BY file_path) AS is_header,
    list_transform(regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1),
        lambda field: nullif(regexp_replace(field, '^"(.*)"$', '\1'), '')) AS fields
FROM batch_lines WHERE dataset = 'transactions'
