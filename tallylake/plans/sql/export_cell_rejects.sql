-- uses: number_cell_types
SELECT row_id, column_name, file_id, row_order_id AS order_id, raw_value,
    CASE
        WHEN NOT regexp_full_match(trim(raw_value, ' '), '[+-]?\d+(\.\d+)?') THEN 'not_a_number'
        WHEN amount IS NULL OR abs(amount) >= (10 ** whole_digits)::BIGINT THEN 'overflow'
    END AS reason
FROM (
    SELECT *, if(
        places = 5, try_cast(raw_value AS DECIMAL(30, 5)), try_cast(raw_value AS DECIMAL(30, 4))
    ) AS amount
    FROM (
        UNPIVOT (SELECT *, order_id AS row_order_id FROM export_rows WHERE sheet_name = 'Records')
        ON COLUMNS(* EXCLUDE (row_id, file_id, row_order_id))
        INTO NAME column_name VALUE raw_value
    )
    JOIN number_cell_types USING (column_name)
)
WHERE trim(raw_value, ' ') <> '' AND reason IS NOT NULL
