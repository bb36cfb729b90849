SELECT source_file, source_row_number, month_date, resale_identifier, resale_identifier || '-' || row_number() OVER (
    PARTITION BY resale_identifier ORDER BY month_date, source_file, source_row_number
) AS unique_identifier
FROM transformed_zone WHERE resale_identifier IS NOT NULL
