WITH weights AS (
    SELECT town, flat_type, count(*) AS weight, median(price_per_sqm) AS base
    FROM usable_sales WHERE year = 2012 GROUP BY ALL
), levels AS (
    SELECT town, flat_type, date_trunc('quarter', month_date)::DATE AS quarter_start, count(*) AS sales,
        median(price_per_sqm) AS level
    FROM usable_sales GROUP BY ALL
)
SELECT quarter_start, count(*) AS strata, sum(sales)::BIGINT AS sale_count,
    100 * sum(weight * level / base) / sum(weight) AS price_index,
    sum(weight) / (SELECT sum(weight) FROM weights) AS weight_covered
FROM levels JOIN weights USING (town, flat_type)
GROUP BY quarter_start
