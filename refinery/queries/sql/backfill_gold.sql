-- Every weekly refresh, replayed; the last one that published a chapter decides its row.
WITH week_ends AS (
    SELECT DISTINCT timezone('UTC', date_trunc('week', timezone('UTC', ingest_date)) + INTERVAL 7 DAY)
               AS week_end
    FROM chapter_bronze
), weekly AS (
    SELECT DISTINCT ON (week_end, chapter_id) *
    FROM scoped JOIN week_ends ON ingest_date < week_end ORDER BY week_end, chapter_id, version DESC
), published AS (
    SELECT DISTINCT ON (chapter_id) chapter_id, chapter_name, city, state, longitude_latitude,
           week_end AS lastloaddate, state_code, dq_warnings, dq_status
    FROM weekly WHERE dq_status <> 'QUARANTINED' ORDER BY chapter_id, week_end DESC
)
SELECT * FROM published
UNION ALL
SELECT * FROM chapter_gold ANTI JOIN published USING (chapter_id)
