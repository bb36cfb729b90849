WITH ranked AS (
    SELECT *, row_number() OVER sale AS place, first(kept_sales) OVER sale AS kept
    FROM kept_sales
    WINDOW sale AS (
        PARTITION BY month_date, town, flat_type, upper(block), street_name, storey_range, floor_area_sqm,
            upper(flat_model), lease_commence_date
        ORDER BY resale_price DESC, source_file, source_row_number
    )
)
SELECT source_file, source_row_number, resale_price, kept.source_file AS kept_source_file,
    kept.source_row_number AS kept_source_row_number, kept.resale_price AS kept_price,
    concat_ws('|',
        if(month <> kept.month, 'month', NULL),
        if(block <> kept.block, 'block', NULL),
        if(flat_model <> kept.flat_model, 'flat_model', NULL),
        if(remaining_lease IS DISTINCT FROM kept.remaining_lease, 'remaining_lease', NULL)
    ) AS differs_in
FROM ranked WHERE place > 1
