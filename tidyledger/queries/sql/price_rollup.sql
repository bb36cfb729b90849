SELECT year, town, flat_type, count(*) AS sale_count, count(anomaly_reason) AS anomaly_count,
    sum(resale_price) AS price_total, median(resale_price) AS median_price,
    median(price_per_sqm) AS median_price_per_sqm
FROM cleaned_zone
GROUP BY CUBE (year, town, flat_type)
HAVING count(*) > 0
