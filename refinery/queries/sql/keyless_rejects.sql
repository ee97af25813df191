-- Every row in scope without an id.
SELECT source_url, run_id, ingest_date, chapter_id, source_object_id, chapter_name, state_code,
       dq_fail, dq_warnings
FROM scoped WHERE coalesce(chapter_id, '') = ''
