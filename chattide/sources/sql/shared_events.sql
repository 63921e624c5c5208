-- The usable topic records.
SELECT * EXCLUDE (reason, record_value) FROM shared_records WHERE reason IS NULL
