-- Every line of every CSV export, with its unquoted cells if it has 21 well-quoted fields.
SELECT * EXCLUDE (lines),
    CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){21}') THEN [
        nullif(if(cell[1] = '"', replace(cell[2:-2], '""', '"'), cell), '')
        FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] END AS cells
FROM (
    SELECT *, lines = [''] AS is_empty, unnest(lines) AS line,
        generate_subscripts(lines, 1) AS line_no
    FROM (
        SELECT file_id, account_id, file_name, arrived_at,
            regexp_split_to_array(regexp_replace(coalesce(content, ''), '^\x{FEFF}', ''), '\r?\n')
                AS lines
        FROM csv_exports
    )
)
