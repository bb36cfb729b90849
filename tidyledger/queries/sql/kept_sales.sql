SELECT *, resale_price / floor_area_sqm AS price_per_sqm, year(month_date)::INT AS year
FROM valid_records_with_lease ANTI JOIN duplicate_rejects USING (source_file, source_row_number)
