SELECT *, skipped_rows < raw_rows AS selected,
    (invalid_rows + duplicate_rows) / nullif(raw_rows - skipped_rows, 0) AS failure_rate
FROM (
    SELECT source_file, raw_rows,
        raw_rows - (SELECT count(*) FROM staging_master z WHERE z.source_file = f.source_file) AS skipped_rows,
        (SELECT count(*) FROM validation_failures z WHERE z.source_file = f.source_file) AS invalid_rows,
        (SELECT count(*) FROM duplicate_rejects z WHERE z.source_file = f.source_file) AS duplicate_rows,
        (SELECT count(*) FROM cleaned_zone z WHERE z.source_file = f.source_file) AS cleaned_rows,
        (SELECT count(*) FROM review_zone z WHERE z.source_file = f.source_file) AS review_rows
    FROM (SELECT source_file, count(*) AS raw_rows FROM resale_records GROUP BY ALL) f
)
