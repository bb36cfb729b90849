WITH rated AS (
    SELECT *, price_per_sqm / ((lower_bound + upper_bound) / 2) AS ratio_to_usual,
        power(10, round_even(log10(ratio_to_usual), 0)) AS slip
    FROM review_zone JOIN kept_sale_bounds USING (year, town, flat_type)
)
SELECT source_file, source_row_number, year, town, flat_type, resale_price, ratio_to_usual,
    CASE
        WHEN slip <> 1 AND price_per_sqm / slip BETWEEN lower_bound AND upper_bound THEN 'DECIMAL_SLIP'
        WHEN ratio_to_usual >= 2 OR ratio_to_usual <= 0.5 THEN 'FAR_OUT'
        ELSE 'NEAR_BOUND'
    END AS finding,
    if(finding = 'DECIMAL_SLIP', resale_price / slip, NULL) AS suggested_price
FROM rated
