SELECT preview, position::INT AS position, source_file, source_row_number, month, town, flat_type
FROM (
    SELECT *, row_number() OVER (PARTITION BY preview ORDER BY source_file, source_row_number) AS position
    FROM (
        SELECT 'master' AS preview, source_file, source_row_number, month, town, flat_type FROM staging_master
        UNION ALL BY NAME
        SELECT unnest(['lease', 'identifiers']) AS preview, * FROM cleaned_zone
        UNION ALL BY NAME
        SELECT 'anomalies' AS preview, * FROM review_zone
    )
    UNION ALL BY NAME
    SELECT 'duplicates' AS preview, * FROM duplicates_in_order
)
WHERE position <= if(preview IN ('anomalies', 'duplicates'), 10, 5)
