-- Each chapter's newest passing row, and the rejects that are newer.
WITH valid AS (
    SELECT DISTINCT ON (chapter_id) * FROM scoped WHERE dq_status <> 'QUARANTINED'
    ORDER BY chapter_id, version DESC
)
SELECT chapter_id, chapter_name, city, state_code, longitude, latitude, run_id, ingest_date, dq_status,
       (SELECT count(*) FROM scoped
        WHERE scoped.chapter_id = valid.chapter_id AND scoped.version > valid.version) AS newer_rejects
FROM valid
