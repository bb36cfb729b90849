SELECT year, town, flat_type, count(*) AS sale_count, q1, q3, lower_bound, upper_bound,
    count(*) FILTER (lower_bound - price_per_sqm > 1e-9 * abs(lower_bound)) AS low_count,
    count(*) FILTER (price_per_sqm - upper_bound > 1e-9 * abs(upper_bound)) AS high_count
FROM usable_sales JOIN usable_sale_bounds USING (year, town, flat_type)
GROUP BY ALL
