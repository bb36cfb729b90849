SELECT month_date, town, flat_type, count(*) AS sale_count, avg(resale_price) AS mean_price,
    left(printf('%02d', round_even(mean_price, 0)::HUGEINT), 2) AS price_code
FROM accepted_deliveries SEMI JOIN stream_keep_highest_price USING (source_file, source_row_number)
GROUP BY month_date, town, flat_type
