SELECT txn_id, lag(txn_id) OVER history AS previous_txn_id, town, month_date,
    lag(month_date) OVER history AS previous_month_date,
    date_diff('month', previous_month_date, month_date)::INT AS months_between,
    resale_price / lag(resale_price) OVER history AS price_ratio
FROM (
    SELECT *, (town, street_name, block, storey_range, flat_type, floor_area_sqm) AS profile
    FROM usable_sales
    WHERE street_name IS NOT NULL AND block IS NOT NULL AND storey_range IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY profile, month_date ORDER BY resale_price DESC, txn_id) = 1
)
WINDOW history AS (PARTITION BY profile ORDER BY month_date)
QUALIFY previous_txn_id IS NOT NULL
