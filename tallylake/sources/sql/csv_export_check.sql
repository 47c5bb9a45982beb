-- uses: csv_lines, csv_rows
SELECT file_id, account_id, file_name, status, data_lines,
    if(status = 'ok', data_lines - split_lines, 0) AS malformed_lines,
    if(status = 'ok', split_lines - good_lines, 0) AS unfit_lines,
    good_lines
FROM (
    SELECT file_id, account_id, file_name,
        first(if(is_empty, 'empty', if(cells IS NULL, 'bad_header', 'ok')) ORDER BY line_no)
            AS status,
        count() FILTER (line_no > 1 AND line <> '') AS data_lines,
        count(cells) FILTER (line_no > 1) AS split_lines,
        (SELECT count() FROM csv_rows WHERE file_id = csv_lines.file_id) AS good_lines
    FROM csv_lines
    GROUP BY file_id, account_id, file_name
)
