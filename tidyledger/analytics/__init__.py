"""Market reports, record linkage and models over a typed table of transactions with a unique `txn_id`."""
