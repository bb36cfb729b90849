SELECT source_file, source_row_number, 'cleaned' AS zone, NULL::VARCHAR AS failure_reason, remaining_lease_recomputed,
    is_anomalous_price AS in_review, resale_identifier, sha256(resale_identifier) AS hashed_resale_identifier
FROM transformed_zone
UNION ALL
SELECT source_file, source_row_number, 'failed', failure_reason, remaining_lease_recomputed, false, NULL, NULL
FROM failed_zone
