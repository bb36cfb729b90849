SELECT * EXCLUDE (resale_identifier), sha256(resale_identifier) AS hashed_resale_identifier FROM transformed_zone
