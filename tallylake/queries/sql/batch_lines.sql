-- The lines of the files that lie directly in a batch folder.
SELECT *, split_part(file_path, '/', 2) AS dataset,
    split_part(file_path, '/', 3)[13:] AS ingest_date,
    regexp_full_match(line_text, '[\s\v]*') AS blank
FROM landing_lines
WHERE regexp_full_match(file_path, 'raw/[^/]+/ingest_date=[^/]+/[^/]+')
