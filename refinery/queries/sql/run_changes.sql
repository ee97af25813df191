-- Each run's snapshot beside its predecessor's.
WITH snapshots AS (
    SELECT DISTINCT ON (source_url, run_id, chapter_id) source_url, run_no, chapter_id,
           struct_pack(chapter_name, city, state_code, longitude, latitude) AS tracked
    FROM scoped JOIN runs USING (source_url, run_id) WHERE chapter_id <> '' ORDER BY version DESC
), previous AS (
    SELECT source_url, run_no + 1 AS run_no, chapter_id, tracked AS before FROM snapshots
)
SELECT source_url, run_id, chapter_id,
       CASE WHEN before IS NULL THEN 'ADDED' WHEN tracked IS NULL THEN 'REMOVED' ELSE 'CHANGED' END
           AS change_kind,
       unnest(coalesce(tracked, before))
FROM snapshots FULL JOIN previous USING (source_url, run_no, chapter_id)
JOIN runs USING (source_url, run_no)
WHERE tracked IS DISTINCT FROM before
