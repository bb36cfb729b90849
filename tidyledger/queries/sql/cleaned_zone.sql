SELECT s.*,
    lower_bound - price_per_sqm > 1e-9 * abs(lower_bound)
        OR price_per_sqm - upper_bound > 1e-9 * abs(upper_bound) AS is_anomalous_price,
    if(is_anomalous_price, 'POTENTIAL_PRICE_ANOMALY_IQR', NULL) AS anomaly_reason
FROM kept_sales s JOIN kept_sale_bounds USING (year, town, flat_type)
