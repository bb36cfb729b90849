-- All filed records, standardized, with the month as it reads before standardizing.
SELECT
    (SELECT tidy FROM text_readings WHERE text = r.month) AS month,
    (SELECT capitals FROM text_readings WHERE text = r.town) AS town,
    (SELECT capitals FROM text_readings WHERE text = r.flat_type) AS flat_type,
    (SELECT tidy FROM text_readings WHERE text = r.block) AS block,
    (SELECT capitals FROM text_readings WHERE text = r.street_name) AS street_name,
    (SELECT capitals FROM text_readings WHERE text = r.storey_range) AS storey_range,
    (SELECT number FROM text_readings WHERE text = r.floor_area_sqm) AS floor_area_sqm,
    (SELECT tidy FROM text_readings WHERE text = r.flat_model) AS flat_model,
    (SELECT try_cast(number AS BIGINT) FROM text_readings WHERE text = r.lease_commence_date AND number % 1 = 0)
        AS lease_commence_date,
    (SELECT tidy FROM text_readings WHERE text = r.remaining_lease) AS remaining_lease,
    (SELECT number FROM text_readings WHERE text = r.resale_price) AS resale_price,
    source_file,
    source_row_number,
    (SELECT tidy_month FROM text_readings WHERE text = r.month) AS month_date,
    (SELECT raw_month FROM text_readings WHERE text = r.month) AS filed_month,
    published_at
FROM filed_records r
