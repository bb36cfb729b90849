SELECT * REPLACE (date_trunc('month', month_date)::DATE AS month_date),
    resale_price / floor_area_sqm AS price_per_sqm, year(month_date)::INT AS year
FROM flat_transactions
WHERE month_date IS NOT NULL AND town IS NOT NULL AND flat_type IS NOT NULL
    AND isfinite(resale_price) AND resale_price > 0 AND isfinite(floor_area_sqm) AND floor_area_sqm > 0
