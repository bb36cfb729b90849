SELECT column_name AS "column",
    if(column_name = 'source_row_number', 'bigint', 'string') AS dtype,
    count(*) AS row_count,
    count(*) - count(value) AS null_count,
    round_even(1000000 * null_count / row_count, 0) / 10000 AS null_pct,
    count(DISTINCT value) AS distinct_count
FROM staged_values
GROUP BY column_name
