SELECT column_name, value, count(*) AS row_count, min(published_at) AS first_seen, count(*) >= 2 AS in_domain,
    list(published_at ORDER BY published_at)[2] AS in_domain_since
FROM (
    SELECT published_at, unnest(['town', 'flat_type', 'flat_model']) AS column_name,
        unnest([town, flat_type, upper(flat_model)]) AS value
    FROM stream_validate_and_quarantine
)
WHERE value IS NOT NULL
GROUP BY column_name, value
