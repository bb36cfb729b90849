SELECT txn_id, town, street_name, block, lease_commence_date,
    first_value(lease_commence_date) OVER (building ORDER BY year_rows DESC, lease_commence_date) AS usual_year,
    max(year_rows) OVER building AS usual_rows,
    count(*) OVER building AS building_rows
FROM (
    SELECT *, count(*) OVER (PARTITION BY town, street_name, block, lease_commence_date) AS year_rows
    FROM flat_transactions
    WHERE town IS NOT NULL AND street_name IS NOT NULL AND block IS NOT NULL AND lease_commence_date IS NOT NULL
)
WINDOW building AS (PARTITION BY town, street_name, block)
QUALIFY lease_commence_date <> usual_year
