-- Gold made from the runs that remain, against gold made from all.
WITH withdrawn AS (
    SELECT source_url, run_id FROM runs ANTI JOIN feature_services USING (source_url)
    UNION
    SELECT source_url, run_id FROM {volume_alerts} WHERE verdict IN ('MISSING', 'DROP')
), remaining AS (
    SELECT DISTINCT ON (chapter_id) * FROM scoped ANTI JOIN withdrawn USING (source_url, run_id)
    ORDER BY chapter_id, version DESC
), published AS (
    SELECT chapter_id, chapter_name, city, state, longitude_latitude, load_time AS lastloaddate,
           state_code, dq_warnings, dq_status, [source_url, run_id] AS origin
    FROM remaining, parameters WHERE dq_status <> 'QUARANTINED'
), corrected AS (
    SELECT * FROM published
    UNION ALL
    SELECT *, [] FROM chapter_gold ANTI JOIN published USING (chapter_id)
), earlier AS (
    SELECT chapter_id, if(run_id IS NULL, [], [source_url, run_id]) AS old_origin
    FROM gold LEFT JOIN silver USING (chapter_id)
)
SELECT chapter_id,
       CASE WHEN origin IS NULL THEN 'DELETED' WHEN origin = old_origin THEN 'KEPT'
            WHEN len(origin) = 0 THEN 'RESTORED' ELSE 'REPUBLISHED' END AS effect,
       corrected.* EXCLUDE (chapter_id, origin)
FROM corrected FULL JOIN earlier USING (chapter_id)
