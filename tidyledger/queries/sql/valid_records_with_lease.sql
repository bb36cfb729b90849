SELECT * EXCLUDE (months),
    months // 12 AS remaining_lease_years,
    months % 12 AS remaining_lease_months,
    printf('%d years %02d months', months // 12, months % 12) AS remaining_lease_recomputed,
    '2026-07-18' AS remaining_lease_as_of_date
FROM (
    SELECT *, greatest(0, (lease_commence_date + 99 - 2026) * 12 + 1 - 7) AS months
    FROM standardized_records ANTI JOIN validation_failures USING (source_file, source_row_number)
)
