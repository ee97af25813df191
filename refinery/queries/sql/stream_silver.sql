-- The newest versions, each in one of the two tables.
SELECT chapter_id, if(dq_status = 'QUARANTINED', 'quarantine', 'silver') AS stored_in, chapter_name,
       city, state_code, longitude, latitude, run_id, ingest_date, dq_fail, dq_warnings, dq_status
FROM latest
