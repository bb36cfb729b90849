SELECT * EXCLUDE (filed_month, failure_reason),
    CASE
        WHEN filed_month NOT BETWEEN DATE '2012-01-01' AND DATE '2016-12-01' THEN 'SKIPPED'
        WHEN r.failure_reason IS NULL THEN 'ACCEPTED'
        ELSE 'FAILED'
    END AS outcome,
    if(outcome = 'FAILED', r.failure_reason, NULL) AS failure_reason
FROM checked_records r
WHERE published_at IS NOT NULL
