-- All filed records with the codes of the rules that they break.
SELECT *, nullif(concat_ws('|',
    if(month_date IS NULL, 'INVALID_MONTH_FORMAT', NULL),
    if(month_date NOT BETWEEN DATE '2012-01-01' AND DATE '2016-12-01', 'MONTH_OUT_OF_SCOPE', NULL),
    if(town IN (SELECT value FROM category_domains WHERE in_domain AND column_name = 'town'),
        NULL, 'INVALID_TOWN'),
    if(flat_type IN (SELECT value FROM category_domains WHERE in_domain AND column_name = 'flat_type'),
        NULL, 'INVALID_FLAT_TYPE'),
    if(upper(flat_model) IN (SELECT value FROM category_domains WHERE in_domain AND column_name = 'flat_model'),
        NULL, 'INVALID_FLAT_MODEL'),
    if(regexp_full_match(storey_range, '[0-9]{2} TO [0-9]{2}'), NULL, 'INVALID_STOREY_RANGE'),
    if(try_cast(left(storey_range, 2) AS DOUBLE) > try_cast(right(storey_range, 2) AS DOUBLE),
        'INVALID_STOREY_ORDER', NULL),
    if(regexp_matches(block, '[0-9]'), NULL, 'INVALID_BLOCK'),
    if(street_name <> '', NULL, 'MISSING_STREET_NAME'),
    if(floor_area_sqm > 0, NULL, 'INVALID_FLOOR_AREA'),
    if(lease_commence_date BETWEEN 1 AND 2026, NULL, 'INVALID_LEASE_COMMENCE_YEAR'),
    if(resale_price > 0, NULL, 'INVALID_RESALE_PRICE')
), '') AS failure_reason
FROM typed_records
