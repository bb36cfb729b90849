-- Stored records, which have no publication time, and delivered ones without their repeats.
SELECT * FROM resale_records
UNION ALL BY NAME
SELECT DISTINCT * FROM resale_deliveries
