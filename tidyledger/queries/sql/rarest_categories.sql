SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY count(*), value NULLS FIRST)::INT AS position,
    value, count(*) AS row_count
FROM (
    SELECT column_name,
        regexp_replace(value, '^[\t-\r\x1c-\x1f\x{85}\p{Z}]+|[\t-\r\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') AS value
    FROM staged_values
    WHERE column_name IN ('town', 'flat_type', 'flat_model', 'storey_range')
)
GROUP BY column_name, value
QUALIFY position <= 10
