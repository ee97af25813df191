-- The incoming rows beside the old gold rows.
WITH compared AS (
    SELECT chapter_id, n.lastloaddate IS NOT NULL AS is_incoming, o.lastloaddate IS NOT NULL AS is_old,
           concat_ws(',',
               CASE WHEN n.chapter_name IS DISTINCT FROM o.chapter_name THEN 'chapter_name' END,
               CASE WHEN n.city IS DISTINCT FROM o.city THEN 'city' END,
               CASE WHEN n.state IS DISTINCT FROM o.state THEN 'state' END,
               CASE WHEN n.longitude_latitude IS DISTINCT FROM o.longitude_latitude
                     AND (abs(n.longitude_latitude - o.longitude_latitude) <= 1e-9) IS NOT TRUE
                    THEN 'longitude_latitude' END,
               CASE WHEN n.state_code IS DISTINCT FROM o.state_code THEN 'state_code' END,
               CASE WHEN n.dq_warnings IS DISTINCT FROM o.dq_warnings THEN 'dq_warnings' END,
               CASE WHEN n.dq_status IS DISTINCT FROM o.dq_status THEN 'dq_status' END) AS changed
    FROM incoming AS n FULL JOIN chapter_gold AS o USING (chapter_id)
)
SELECT chapter_id,
       CASE WHEN NOT is_old THEN 'INSERT' WHEN NOT is_incoming THEN 'KEEP'
            WHEN changed <> '' THEN 'UPDATE' ELSE 'RESTAMP' END AS merge_action,
       CASE WHEN merge_action = 'UPDATE' THEN changed END AS changed_columns,
       CASE WHEN is_incoming THEN NULL
            WHEN chapter_id IN (SELECT chapter_id FROM latest) THEN 'QUARANTINED'
            WHEN chapter_id IN (SELECT chapter_id FROM tagged) THEN 'OUT_OF_SCOPE'
            ELSE 'NOT_IN_LOG' END AS keep_reason
FROM compared
