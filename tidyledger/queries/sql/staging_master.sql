SELECT r.* FROM resale_records r LEFT JOIN text_readings ON text = r.month
WHERE raw_month IS NULL OR raw_month BETWEEN DATE '2012-01-01' AND DATE '2016-12-01'
QUALIFY count(raw_month) OVER (PARTITION BY source_file) > 0
