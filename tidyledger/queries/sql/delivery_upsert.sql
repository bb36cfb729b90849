SELECT month, town, flat_type, block, street_name, storey_range, floor_area_sqm, flat_model,
        lease_commence_date, remaining_lease, resale_price, source_file, source_row_number, published_at,
    CASE
        WHEN published_at IS NULL THEN 'UNCHANGED'
        WHEN bool_or(published_at IS NULL) OVER sale THEN 'REPLACED'
        ELSE 'INSERTED'
    END AS state
FROM (SELECT * FROM kept_sales UNION ALL BY NAME SELECT * FROM accepted_deliveries)
WINDOW sale AS (
    PARTITION BY month, town, flat_type, block, street_name, storey_range, floor_area_sqm, flat_model,
        lease_commence_date, remaining_lease
)
QUALIFY row_number() OVER (
    sale ORDER BY resale_price DESC, published_at NULLS FIRST, source_file, source_row_number
) = 1
