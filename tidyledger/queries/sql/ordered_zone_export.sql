SELECT zone, position, nullif(source_file, '') AS source_file, source_row_number,
    nullif(street_name, '') AS street_name, resale_price
FROM (
    SELECT 'cleaned' AS zone, row_number() OVER (ORDER BY source_file, source_row_number) AS position, *
    FROM cleaned_zone
    UNION ALL BY NAME
    SELECT 'failed' AS zone, row_number() OVER (ORDER BY source_file, source_row_number) AS position, *
    FROM validation_failures
    UNION ALL BY NAME
    SELECT 'failed' AS zone, * REPLACE (position + (SELECT count(*) FROM validation_failures) AS position)
    FROM duplicates_in_order
)
