-- Every text in the records with the ways in which it can be read.
SELECT text,
    trim(regexp_replace(text, '[\t-\r\x1c-\x1f\x{85}\p{Z}]+', ' ', 'g'), ' ') AS tidy,
    upper(replace(tidy, 'ß', 'SS')) AS capitals,
    CASE WHEN regexp_full_match(text, '[0-9]{4}-(0?[1-9]|1[0-2])') AND text NOT LIKE '0000%'
        THEN try_cast(text || '-01' AS DATE) END AS raw_month,
    CASE WHEN regexp_full_match(tidy, '[0-9]{4}-(0?[1-9]|1[0-2])') AND tidy NOT LIKE '0000%'
        THEN try_cast(tidy || '-01' AS DATE) END AS tidy_month,
    CASE WHEN regexp_full_match(text, '[\t-\r ]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\t-\r ]*')
        AND isfinite(try_cast(tidy AS DOUBLE)) THEN try_cast(tidy AS DOUBLE) END AS number
FROM (
    SELECT DISTINCT unnest([month, town, flat_type, block, street_name, storey_range, floor_area_sqm, flat_model,
        lease_commence_date, remaining_lease, resale_price]) AS text
    FROM filed_records
)
