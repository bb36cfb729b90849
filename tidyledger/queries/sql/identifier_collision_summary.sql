SELECT count(*) AS row_count,
    count(DISTINCT resale_identifier) AS distinct_identifiers,
    count(DISTINCT sha256(resale_identifier)) AS distinct_hashes,
    (SELECT count(*) FROM identifier_collisions) AS rows_sharing_identifier
FROM transformed_zone
