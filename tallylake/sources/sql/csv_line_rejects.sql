-- uses: csv_lines, csv_rows, csv_export_check
SELECT file_id, account_id, file_name, line_no, line,
    if(status <> 'ok', status, if(cells IS NULL, 'malformed', 'unfit_number')) AS reason
FROM csv_lines
JOIN csv_export_check USING (file_id, account_id, file_name)
ANTI JOIN csv_rows USING (file_id, line_no)
WHERE if(line_no = 1, status <> 'ok', line <> '')
