SELECT source_file, source_row_number, code, column_name, raw_value
FROM (
    SELECT *, CASE
        WHEN code LIKE '%MONTH%' THEN 'month'
        WHEN code LIKE '%STOREY%' THEN 'storey_range'
        WHEN code = 'INVALID_FLOOR_AREA' THEN 'floor_area_sqm'
        WHEN code = 'INVALID_LEASE_COMMENCE_YEAR' THEN 'lease_commence_date'
        ELSE lower(regexp_replace(code, '^[A-Z]+_', ''))
    END AS column_name
    FROM (SELECT source_file, source_row_number, unnest(split(failure_reason, '|')) AS code FROM validation_failures)
)
JOIN (
    SELECT * FROM resale_records
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (source_file, source_row_number))))
) USING (source_file, source_row_number, column_name)
