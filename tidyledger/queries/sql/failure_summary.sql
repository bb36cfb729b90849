SELECT failure_reason, count(*) AS row_count FROM failed_zone GROUP BY ALL
