WITH ranked AS (
    SELECT year, flat_type, town, count(*) AS sale_count, median(resale_price) AS median_price,
        rank() OVER (PARTITION BY year, flat_type ORDER BY median(resale_price) DESC)::INT AS price_rank,
        max(resale_price) AS top_price, first(txn_id ORDER BY resale_price DESC, txn_id) AS top_txn_id
    FROM usable_sales
    GROUP BY year, flat_type, town
)
SELECT this.*, prior.price_rank AS previous_rank
FROM ranked this LEFT JOIN ranked prior
    ON this.town = prior.town AND this.flat_type = prior.flat_type AND this.year = prior.year + 1
