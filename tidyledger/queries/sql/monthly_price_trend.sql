WITH series AS (
    SELECT town, flat_type, month_date, count(*) AS sale_count, avg(resale_price) AS mean_price,
        median(resale_price) AS median_price
    FROM usable_sales
    GROUP BY ALL
), pairs AS (
    SELECT this.*, prior, date_diff('month', prior.month_date, this.month_date) AS gap
    FROM series this JOIN series prior USING (town, flat_type)
)
SELECT town, flat_type, month_date, sale_count, mean_price, median_price,
    max(median_price / prior.median_price) FILTER (gap = 1) AS ratio_to_last_month,
    max(median_price / prior.median_price) FILTER (gap = 12) AS ratio_to_last_year,
    sum(prior.sale_count) FILTER (gap < 12)::BIGINT AS sales_12m,
    sum(prior.sale_count * prior.mean_price) FILTER (gap < 12) / sales_12m AS mean_price_12m
FROM pairs
WHERE gap BETWEEN 0 AND 12
GROUP BY town, flat_type, month_date, sale_count, mean_price, median_price
