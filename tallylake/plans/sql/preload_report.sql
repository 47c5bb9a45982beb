-- uses: loadable_export_rows, new_export_rows
SELECT file_id, account_id, total_in_file,
    total_in_file - loadable AS total_rejected,
    (stored - total_new + sum(total_new) OVER queue)::BIGINT AS total_in_database,
    total_new,
    loadable - total_new AS total_duplicates,
    if(total_new = 0, 'nothing_new', if(total_duplicates = 0, 'all_new', 'mixed')) AS status
FROM (
    SELECT *,
        (SELECT count() FROM export_rows WHERE file_id = f.file_id AND sheet_name = 'Records')
            AS total_in_file,
        (SELECT count() FROM loadable_export_rows WHERE file_id = f.file_id) AS loadable,
        (SELECT count() FROM new_export_rows WHERE file_id = f.file_id) AS total_new,
        (SELECT count() FROM bronze_trades WHERE account_id = f.account_id) AS stored
    FROM export_files AS f
)
WINDOW queue AS (PARTITION BY account_id ORDER BY arrived_at, file_id)
