SELECT year, multiplier, count(*) AS sale_count,
    count(*) FILTER (low - price_per_sqm > 1e-9 * abs(low)) AS low_count,
    count(*) FILTER (price_per_sqm - high > 1e-9 * abs(high)) AS high_count,
    (low_count + high_count) / sale_count AS review_share
FROM (
    SELECT *, q1 - multiplier * (q3 - q1) AS low, q3 + multiplier * (q3 - q1) AS high
    FROM (SELECT *, unnest([1, 1.5, 2, 2.5, 3, 4, 5]::DOUBLE[]) AS multiplier FROM kept_sale_bounds)
)
JOIN kept_sales USING (year, town, flat_type)
GROUP BY year, multiplier
