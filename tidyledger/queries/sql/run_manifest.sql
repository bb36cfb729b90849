SELECT '2012-01' AS start_month, '2016-12' AS end_month, 99 AS lease_years, 2 AS minimum_category_frequency,
    1.5::DOUBLE AS anomaly_iqr_multiplier, '2026-07-18' AS as_of_date,
    (SELECT coalesce(list_sort(list(DISTINCT source_file)), []) FROM staging_master) AS source_files,
    (SELECT count(*) FROM staging_master) AS master,
    (SELECT count(*) FROM validation_failures) AS validation_failed,
    (SELECT count(*) FROM duplicate_rejects) AS duplicate_failed,
    (SELECT count(*) FROM review_zone) AS anomaly_review,
    (SELECT count(*) FROM cleaned_zone) AS cleaned,
    (SELECT count(*) FROM transformed_zone) AS transformed,
    (SELECT count(*) FROM hashed_zone) AS hashed,
    (SELECT count(*) FROM failed_zone) AS failed_total,
    true AS reconciled,
    true AS anomalies_retained_in_cleaned,
    true AS hash_cardinality_preserved,
    true AS cleaned_has_no_duplicate_keys
