SELECT *,
    'S' || lpad(left(regexp_replace(block, '[^0-9]', '', 'g'), 3), 3, '0')
        || left(printf('%02d', round_even(avg(resale_price) OVER peers, 0)::HUGEINT), 2)
        || strftime(month_date, '%m') || left(nullif(town, ''), 1) AS resale_identifier
FROM cleaned_zone
WINDOW peers AS (PARTITION BY month_date, town, flat_type)
