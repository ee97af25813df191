-- Silver as consumers see it.
SELECT * EXCLUDE (dq_warnings, dq_status) FROM incoming
