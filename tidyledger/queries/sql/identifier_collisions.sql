SELECT source_file, source_row_number, month_date, town, flat_type, block, resale_price, resale_identifier,
    count(resale_identifier) OVER (PARTITION BY resale_identifier) AS sharing_count
FROM transformed_zone
QUALIFY sharing_count > 1
