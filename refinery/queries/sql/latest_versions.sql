-- Each chapter's newest version, and how many rows in scope it has.
SELECT chapter_id, chapter_name, city, state, source_object_id, longitude, latitude, state_code,
       source_url, run_id, ingest_date, count(*) OVER (PARTITION BY chapter_id) AS version_count
FROM scoped
QUALIFY row_number() OVER (PARTITION BY chapter_id ORDER BY version DESC) = 1
