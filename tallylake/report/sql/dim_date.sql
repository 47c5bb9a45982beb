SELECT day::DATE AS date,
    year(day)::INT AS year,
    month(day)::INT AS month_num,
    monthname(day) AS month_name,
    strftime(day, '%b') AS month_short,
    'Q' || quarter(day) AS quarter,
    dayname(day) AS day_name,
    isodow(day)::INT AS day_num,
    (count() FILTER (isodow(day) = 7 OR dayofyear(day) = 1) OVER year_so_far)::INT AS week_num,
    strftime(day, '%Y%m')::INT AS month_sort
FROM (
    SELECT unnest(
        generate_series(DATE '2026-01-01', make_date(year(max(loaded_at)), 12, 31), INTERVAL 1 DAY)
    ) AS day
    FROM bronze_trades
)
WINDOW year_so_far AS (PARTITION BY year(day) ORDER BY day)
