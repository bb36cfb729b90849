WITH groups(knowledge, sales) AS (
    SELECT 'flat_and_month', count(*) FROM hashed_zone
        GROUP BY town, street_name, block, storey_range, flat_type, month_date
    UNION ALL SELECT 'building_and_month', count(*) FROM hashed_zone GROUP BY town, street_name, block, month_date
    UNION ALL SELECT 'building_and_year', count(*) FROM hashed_zone GROUP BY town, street_name, block, year
    UNION ALL SELECT 'street_and_year', count(*) FROM hashed_zone GROUP BY town, street_name, year
    UNION ALL SELECT 'town_type_and_month', count(*) FROM hashed_zone GROUP BY town, flat_type, month_date
    UNION ALL SELECT 'identifier', count(*) FROM hashed_zone GROUP BY hashed_resale_identifier
)
SELECT knowledge, sum(sales)::BIGINT AS sale_count, count(*) AS group_count,
    count(*) FILTER (sales = 1) AS unique_sales,
    sum(if(sales < 5, sales, 0))::BIGINT AS exposed_sales, exposed_sales / sale_count AS exposed_share
FROM groups GROUP BY knowledge
