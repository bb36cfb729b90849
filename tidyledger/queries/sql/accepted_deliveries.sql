SELECT * EXCLUDE (outcome, failure_reason) FROM stream_validate_and_quarantine WHERE outcome = 'ACCEPTED'
