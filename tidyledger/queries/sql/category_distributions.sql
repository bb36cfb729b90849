SELECT column_name, value, count(*) AS row_count,
    rank() OVER (PARTITION BY column_name ORDER BY count(*) DESC) AS frequency_rank
FROM staged_values
WHERE column_name IN ('town', 'flat_type', 'flat_model', 'storey_range')
GROUP BY column_name, value
