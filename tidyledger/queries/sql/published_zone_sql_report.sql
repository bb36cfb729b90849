SELECT year(month_date)::INT AS resale_year, month(month_date)::INT AS resale_month, town, flat_type,
    count(*) AS sale_count,
    count(anomaly_reason) AS anomaly_count,
    avg(resale_price) AS mean_price,
    median(price_per_sqm) AS median_price_per_sqm,
    count(DISTINCT hashed_resale_identifier) AS distinct_hashes,
    coalesce(max(failures), 0) AS failed_count
FROM hashed_zone
LEFT JOIN (SELECT month_date, town, flat_type, count(*) AS failures FROM failed_zone GROUP BY ALL)
    USING (month_date, town, flat_type)
WHERE month_date BETWEEN DATE '2015-07-01' AND DATE '2016-06-01'
GROUP BY month_date, town, flat_type
