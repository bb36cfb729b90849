SELECT * FROM cleaned_zone WHERE is_anomalous_price
