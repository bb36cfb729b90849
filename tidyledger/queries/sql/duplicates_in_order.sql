SELECT *, row_number() OVER (
    ORDER BY month, town, flat_type, block, street_name, storey_range, floor_area_sqm, flat_model,
        lease_commence_date, remaining_lease NULLS LAST, resale_price DESC, source_file, source_row_number
) AS position
FROM duplicate_rejects
