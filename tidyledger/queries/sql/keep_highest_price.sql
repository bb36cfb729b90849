SELECT txn_id,
    first_value(txn_id) OVER (sale ORDER BY if(isnan(resale_price), NULL, resale_price) DESC NULLS LAST, txn_id)
        AS kept_txn_id,
    count(*) OVER sale AS key_rows,
    if(txn_id = kept_txn_id, NULL, 'DUPLICATE_LOWER_PRICE') AS failure_reason
FROM flat_transactions
WINDOW sale AS (
    PARTITION BY month, town, flat_type, block, street_name, storey_range, flat_model, lease_commence_date,
        remaining_lease, if(isnan(floor_area_sqm), NULL, floor_area_sqm)
)
