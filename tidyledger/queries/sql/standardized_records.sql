SELECT * EXCLUDE (filed_month, published_at)
FROM typed_records SEMI JOIN staging_master USING (source_file, source_row_number)
WHERE published_at IS NULL
