SELECT txn_id, peer_mean_price,
    'S' || lpad(left(regexp_replace(block, '[^0-9]', '', 'g'), 3), 3, '0')
        || left(printf('%02d', round_even(peer_mean_price, 0)::HUGEINT), 2)
        || strftime(month_date, '%m') || left(nullif(town, ''), 1) AS resale_identifier,
    sha256(resale_identifier) AS hashed_resale_identifier
FROM (SELECT *, date_trunc('month', month_date) AS sale_month FROM flat_transactions)
LEFT JOIN (
    SELECT date_trunc('month', month_date) AS sale_month, town, flat_type, avg(resale_price) AS peer_mean_price
    FROM flat_transactions
    WHERE isfinite(resale_price) AND resale_price > 0
    GROUP BY ALL
) USING (sale_month, town, flat_type)
