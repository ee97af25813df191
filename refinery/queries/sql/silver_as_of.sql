-- The log before each date, refined on its own.
WITH snapshots AS (
    SELECT DISTINCT ON (as_of, chapter_id) *
    FROM (VALUES (TIMESTAMPTZ '2026-02-01 00:00:00+00'), (TIMESTAMPTZ '2026-03-01 00:00:00+00'),
                 (TIMESTAMPTZ '2026-04-01 00:00:00+00')) AS dates(as_of)
    JOIN scoped ON ingest_date < as_of ORDER BY as_of, chapter_id, version DESC
)
SELECT as_of, chapter_id, chapter_name, city, state_code, longitude, latitude, run_id, ingest_date,
       dq_status
FROM snapshots WHERE dq_status <> 'QUARANTINED'
