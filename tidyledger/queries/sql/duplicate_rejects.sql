SELECT *, 'DUPLICATE_LOWER_PRICE' AS failure_reason
FROM valid_records_with_lease
QUALIFY row_number() OVER (
    PARTITION BY month, town, flat_type, block, street_name, storey_range, floor_area_sqm, flat_model,
        lease_commence_date, remaining_lease
    ORDER BY resale_price DESC, source_file, source_row_number
) > 1
