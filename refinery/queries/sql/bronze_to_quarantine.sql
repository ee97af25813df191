-- The newest versions that fail.
SELECT ingest_run_id, chapter_id, chapter_name, city, state, state_code, source_object_id,
       longitude, latitude, dq_fail, dq_warnings, dq_status, load_time AS lastloaddate, raw_payload
FROM latest, parameters WHERE dq_status = 'QUARANTINED'
