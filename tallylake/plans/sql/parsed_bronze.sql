-- Bronze with both times parsed, and whether either is present but unreadable.
SELECT *,
    opening_time_raw IS NOT NULL AND opening_time IS NULL AS bad_opening,
    closing_time_raw IS NOT NULL AND closing_time IS NULL AS bad_closing,
    NOT bad_opening AND NOT bad_closing AS is_valid
FROM (
    SELECT *, times[1] AS opening_time, times[2] AS closing_time
    FROM (
        SELECT *, [
            CASE WHEN regexp_full_match(
                raw, '\d\d?/\d\d?/(19|20)\d\d ([01]?\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,3})?'
            ) THEN try_strptime(split_part(raw, '.', 1), '%d/%m/%Y %H:%M:%S')
                + to_milliseconds(try_cast(rpad(split_part(raw, '.', 2), 3, '0') AS INT))
            END
            FOR raw IN [opening_time_raw, closing_time_raw]
        ] AS times
        FROM bronze_trades
    )
)
