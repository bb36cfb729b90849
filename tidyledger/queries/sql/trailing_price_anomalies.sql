WITH bounds AS (
    SELECT town, flat_type, this.month_date, count(*) AS peers,
        quantile_cont(price_per_sqm, 0.25) AS q1, quantile_cont(price_per_sqm, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound
    FROM (SELECT DISTINCT town, flat_type, month_date FROM usable_sales) this
    JOIN usable_sales prior USING (town, flat_type)
    WHERE date_diff('month', prior.month_date, this.month_date) BETWEEN 1 AND 12
    GROUP BY town, flat_type, this.month_date
)
SELECT txn_id, price_per_sqm, coalesce(peers, 0) AS peer_count, q1, q3,
    coalesce(lower_bound - price_per_sqm > 1e-9 * abs(lower_bound)
        OR price_per_sqm - upper_bound > 1e-9 * abs(upper_bound), false) AS is_anomalous_price
FROM usable_sales LEFT JOIN bounds USING (town, flat_type, month_date)
