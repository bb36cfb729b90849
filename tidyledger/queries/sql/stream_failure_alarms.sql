WITH checked AS (
    SELECT make_timestamp(epoch_us(published_at))::DATE AS published_day, failure_reason
    FROM stream_validate_and_quarantine
    WHERE outcome <> 'SKIPPED'
), top_codes AS (
    SELECT published_day, code AS top_code
    FROM (SELECT published_day, unnest(split(failure_reason, '|')) AS code FROM checked)
    GROUP BY published_day, code
    QUALIFY row_number() OVER (PARTITION BY published_day ORDER BY count(*) DESC, code) = 1
)
SELECT published_day, count(*) AS checked_rows, count(failure_reason) AS failed_rows,
    failed_rows / checked_rows AS failure_rate, 5 * failed_rows > checked_rows AS alarm, top_code
FROM checked LEFT JOIN top_codes USING (published_day)
GROUP BY published_day, top_code
