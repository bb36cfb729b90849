SELECT year, town, flat_type,
    quantile_cont(price_per_sqm, 0.25) AS q1,
    quantile_cont(price_per_sqm, 0.75) AS q3,
    q1 - 1.5 * (q3 - q1) AS lower_bound,
    q3 + 1.5 * (q3 - q1) AS upper_bound
FROM kept_sales
GROUP BY year, town, flat_type
