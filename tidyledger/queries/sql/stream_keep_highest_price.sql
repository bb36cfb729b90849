SELECT * EXCLUDE (month_date), count(*) OVER sale AS filings
FROM accepted_deliveries
WINDOW sale AS (
    PARTITION BY month, town, flat_type, block, street_name, storey_range, floor_area_sqm, flat_model,
        lease_commence_date, remaining_lease
)
QUALIFY row_number() OVER (sale ORDER BY resale_price DESC, published_at, source_file, source_row_number) = 1
