WITH months AS (
    SELECT month_date, count(source_file) AS row_count, count(DISTINCT source_file) AS file_count
    FROM (SELECT unnest(generate_series(DATE '2012-01-01', DATE '2016-12-01', INTERVAL 1 MONTH))::DATE AS month_date)
    LEFT JOIN standardized_records USING (month_date)
    GROUP BY month_date
)
SELECT this.month_date, this.row_count, this.file_count, median(other.row_count) AS usual_rows, CASE
    WHEN this.row_count = 0 THEN 'MISSING'
    WHEN this.row_count <= usual_rows / 2 THEN 'LOW'
    WHEN this.row_count >= usual_rows * 2 THEN 'HIGH'
    ELSE 'USUAL'
END AS verdict
FROM months this JOIN months other ON abs(date_diff('month', this.month_date, other.month_date)) <= 6
GROUP BY this.month_date, this.row_count, this.file_count
