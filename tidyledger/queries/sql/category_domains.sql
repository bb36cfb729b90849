SELECT column_name, value, count(*) AS row_count, count(*) >= 2 AS in_domain
FROM (
    SELECT unnest(['town', 'flat_type', 'flat_model']) AS column_name,
        unnest([town, flat_type, upper(flat_model)]) AS value
    FROM standardized_records
)
WHERE value IS NOT NULL
GROUP BY ALL
