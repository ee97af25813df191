-- Each service's distinct rejected payloads.
SELECT DISTINCT source_url, raw_payload, chapter_id, state_code, dq_fail
FROM scoped WHERE dq_status = 'QUARANTINED'
