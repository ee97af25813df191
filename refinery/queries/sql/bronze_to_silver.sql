-- The newest versions that pass.
SELECT raw_payload, source_url, run_id, ingest_date, chapter_id, chapter_name, city, state,
       source_object_id, longitude, latitude, load_time AS lastloaddate, ingest_run_id, state_code,
       dq_fail, dq_warnings, dq_status
FROM silver, parameters
