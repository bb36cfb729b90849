SELECT * EXCLUDE (month_date, published_at, sale),
    row_number() OVER versions::INT AS version,
    published_at AS valid_from,
    lead(published_at) OVER versions AS valid_to,
    lag(resale_price) OVER versions AS previous_price
FROM (
    SELECT *, (month, town, flat_type, block, street_name, storey_range, floor_area_sqm, flat_model,
        lease_commence_date, remaining_lease) AS sale
    FROM accepted_deliveries
    QUALIFY resale_price > coalesce(max(resale_price) OVER (
        PARTITION BY sale ORDER BY published_at, source_file, source_row_number
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 0)
)
WINDOW versions AS (PARTITION BY sale ORDER BY resale_price)
