SELECT source_file, source_row_number, year, town, flat_type, price_per_sqm, lower_bound, upper_bound, CASE
    WHEN lower_bound IS NULL THEN 'NO_PEERS'
    WHEN lower_bound - price_per_sqm > 1e-9 * abs(lower_bound) THEN 'LOW'
    WHEN price_per_sqm - upper_bound > 1e-9 * abs(upper_bound) THEN 'HIGH'
    ELSE 'NORMAL'
END AS verdict
FROM (SELECT *, year(month_date)::INT AS year, resale_price / floor_area_sqm AS price_per_sqm FROM accepted_deliveries)
LEFT JOIN kept_sale_bounds USING (year, town, flat_type)
