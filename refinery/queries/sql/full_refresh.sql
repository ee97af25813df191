-- The consumer view once the pages have gone through all layers.
WITH published AS (
    SELECT chapter_id, chapter_name, city, state, longitude_latitude, load_time AS lastloaddate,
           state_code
    FROM refreshed, parameters WHERE dq_status <> 'QUARANTINED'
)
SELECT * FROM published
UNION ALL
SELECT * EXCLUDE (dq_warnings, dq_status) FROM chapter_gold ANTI JOIN published USING (chapter_id)
