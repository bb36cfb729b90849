SELECT loser.source_file, winner.source_file AS winning_file, count(*) AS duplicate_rows,
    count(*) FILTER (loser.resale_price = winner.resale_price) AS equal_price_rows
FROM duplicate_rejects loser JOIN kept_sales winner
    USING (month, town, flat_type, block, street_name, storey_range, floor_area_sqm, flat_model, lease_commence_date)
WHERE loser.remaining_lease IS NOT DISTINCT FROM winner.remaining_lease
GROUP BY ALL
