SELECT published_month, date_diff('month', tidy_month, published_month)::INT AS lag_months,
    count(*) AS delivered_rows,
    count(DISTINCT (source_file, source_row_number)) AS distinct_rows,
    count(DISTINCT source_file) AS file_count
FROM (
    SELECT *, date_trunc('month', make_timestamp(epoch_us(published_at)))::DATE AS published_month
    FROM resale_deliveries
)
LEFT JOIN text_readings ON text = month
GROUP BY ALL
