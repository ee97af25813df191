-- The user's own gold table once the pages have gone through all layers.
WITH published AS (
    SELECT chapter_id, chapter_name, city, state, longitude_latitude, load_time AS lastloaddate,
           state_code, dq_warnings, dq_status
    FROM refreshed, parameters WHERE dq_status <> 'QUARANTINED'
), merged AS (
    SELECT * FROM published
    UNION ALL
    SELECT * FROM chapter_gold ANTI JOIN published USING (chapter_id)
)
SELECT merged.*, chapter_gold.lastloaddate AS legacy_loaddate, 'MANAGED' AS table_kind
FROM merged LEFT JOIN chapter_gold USING (chapter_id)
