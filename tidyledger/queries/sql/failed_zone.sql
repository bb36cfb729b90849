SELECT * FROM validation_failures
UNION ALL BY NAME
SELECT * FROM duplicate_rejects
