-- Silver from the whole log, compared with silver from its earlier part.
WITH earlier AS (
    SELECT DISTINCT ON (chapter_id) chapter_id, dq_status AS first_status
    FROM scoped, parameters WHERE ingest_date < cutoff ORDER BY chapter_id, version DESC
)
SELECT chapter_id,
       CASE WHEN first_status IS NULL THEN 'ADDED' WHEN dq_status IS NULL THEN 'REMOVED'
            WHEN ingest_date >= cutoff THEN 'REPLACED' ELSE 'KEPT' END AS change_kind,
       chapter_name, city, state_code, longitude, latitude, run_id, ingest_date, dq_status
FROM silver
FULL JOIN (SELECT * FROM earlier WHERE first_status <> 'QUARANTINED') USING (chapter_id), parameters
