SELECT column_name, value
FROM (SELECT COLUMNS(*)::VARCHAR FROM staging_master) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
