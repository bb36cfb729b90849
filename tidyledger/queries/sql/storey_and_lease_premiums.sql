WITH rated AS (
    SELECT *, price_per_sqm / median(price_per_sqm) OVER (PARTITION BY year, town, flat_type) AS premium
    FROM usable_sales
)
SELECT 'storey' AS factor, left(storey_range, 2)::INT AS band, count(*) AS sale_count, median(premium) AS median_premium
FROM rated
WHERE regexp_full_match(storey_range, '[0-9]{2} TO [0-9]{2}') AND left(storey_range, 2) <= right(storey_range, 2)
GROUP BY ALL
UNION ALL
SELECT 'lease', (greatest(0, lease_commence_date + 99 - year) // 10 * 10)::INT, count(*), median(premium)
FROM rated
WHERE lease_commence_date BETWEEN 1 AND year
GROUP BY ALL
