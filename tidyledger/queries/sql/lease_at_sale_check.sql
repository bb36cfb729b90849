SELECT txn_id,
    CASE WHEN month_date IS NOT NULL AND lease_commence_date BETWEEN 1 AND 9999
        THEN greatest(0, (lease_commence_date + 99 - year(month_date)) * 12 + 1 - month(month_date))
    END AS months_at_sale,
    CASE WHEN regexp_full_match(lower(remaining_lease), ' *[0-9]{1,3}(|\.0| years| years [0-9]{1,3} months) *')
        THEN 12 * regexp_extract_all(remaining_lease, '[0-9]+')[1]::BIGINT
            + coalesce(regexp_extract_all(remaining_lease, '[0-9]+')[2]::BIGINT, 0)
    END AS stated_months,
    CASE
        WHEN months_at_sale IS NULL THEN 'NOT_COMPUTABLE'
        WHEN remaining_lease IS NULL OR trim(remaining_lease, ' ') = '' THEN 'NOT_STATED'
        WHEN stated_months IS NULL THEN 'UNREADABLE'
        WHEN abs(months_at_sale - stated_months) < 12 THEN 'AGREES'
        ELSE 'DIFFERS'
    END AS verdict
FROM flat_transactions
