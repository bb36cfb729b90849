SELECT zone, year(month_date)::INT AS resale_year, month(month_date)::INT AS resale_month,
    count(*) AS row_count, sum(resale_price) AS price_total
FROM (
    SELECT unnest(['cleaned', 'transformed', 'hashed']) AS zone, month_date, resale_price FROM cleaned_zone
    UNION ALL
    SELECT 'failed', month_date, resale_price FROM failed_zone
)
GROUP BY ALL
