-- The newest passing versions over the old gold table.
WITH published AS (
    SELECT DISTINCT ON (chapter_id) chapter_id, chapter_name, city, state, longitude_latitude,
           ingest_date AS lastloaddate, state_code, dq_warnings, dq_status
    FROM scoped WHERE dq_status <> 'QUARANTINED' ORDER BY chapter_id, version DESC
)
SELECT * FROM published
UNION ALL
SELECT * FROM chapter_gold ANTI JOIN published USING (chapter_id)
