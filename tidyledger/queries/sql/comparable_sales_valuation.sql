WITH ranked AS (
    SELECT this.txn_id, prior.txn_id AS comparable_id, prior.price_per_sqm AS rate, row_number() OVER (
        PARTITION BY this.txn_id
        ORDER BY round(abs(this.floor_area_sqm - prior.floor_area_sqm), 6), prior.month_date DESC, prior.txn_id
    ) AS place
    FROM usable_sales this JOIN usable_sales prior USING (town, street_name, flat_type)
    WHERE date_diff('month', prior.month_date, this.month_date) BETWEEN 1 AND 12
), chosen AS (
    SELECT txn_id, list(comparable_id ORDER BY place) AS ids, median(rate) AS rate
    FROM ranked WHERE place <= 5 GROUP BY ALL
)
SELECT txn_id, coalesce(ids, []) AS comparable_ids, floor_area_sqm * rate AS estimated_price,
    resale_price / estimated_price AS price_ratio
FROM usable_sales LEFT JOIN chosen USING (txn_id)
