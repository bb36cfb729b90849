WITH shares AS (
    SELECT column_name, year, value, count(*) / sum(count(*)) OVER (PARTITION BY column_name, year) AS share
    FROM (
        SELECT year(month_date)::INT AS year,
            unnest(['town', 'flat_type', 'flat_model', 'storey_range']) AS column_name,
            unnest([town, flat_type, upper(flat_model), storey_range]) AS value
        FROM standardized_records
        WHERE month_date BETWEEN DATE '2012-01-01' AND DATE '2016-12-01'
    )
    GROUP BY column_name, year, value
)
SELECT coalesce(this.column_name, prior.column_name) AS column_name, coalesce(this.year, prior.year + 1) AS year,
    sum(abs(coalesce(this.share, 0) - coalesce(prior.share, 0))) / 2 AS drift,
    count(*) - count(prior.share) AS new_values,
    count(*) - count(this.share) AS lost_values
FROM shares this FULL JOIN shares prior
    ON this.column_name = prior.column_name AND this.year = prior.year + 1
    AND this.value IS NOT DISTINCT FROM prior.value
GROUP BY 1, 2
HAVING count(this.share) > 0 AND count(prior.share) > 0
