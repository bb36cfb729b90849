SELECT config_id, town, months // 120 AS decades_left, count(*) AS sale_count,
    count(*) FILTER (months = 0) AS expired_count, min(months) AS min_months, max(months) AS max_months
FROM (
    SELECT config_id, town,
        greatest(0, (lease_commence_date + lease_years - year(as_of_date)) * 12 + 1 - month(as_of_date)) AS months
    FROM flat_transactions JOIN run_configs ON lease_commence_date BETWEEN 1 AND year(as_of_date)
    WHERE town IS NOT NULL
)
GROUP BY ALL
