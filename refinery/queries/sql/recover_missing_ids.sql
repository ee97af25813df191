-- Each row without an id, with its object's nearest earlier and later id and its registry entry.
WITH witnesses AS (
    SELECT source_url AS url, source_object_id AS object, ingest_date AS seen, min(chapter_id) AS id
    FROM tagged WHERE chapter_id <> '' GROUP BY ALL
), searched AS (
    SELECT *,
           (SELECT arg_max(id, seen) FROM witnesses
            WHERE url = source_url AND object = source_object_id AND seen <= ingest_date) AS earlier,
           (SELECT arg_min(id, seen) FROM witnesses
            WHERE url = source_url AND object = source_object_id AND seen > ingest_date) AS later,
           (SELECT nullif(attrs.chapter_id, '') FROM chapter_registry AS entry
            WHERE entry.source_url = reject.source_url AND object_id::VARCHAR = source_object_id)
               AS registered
    FROM (SELECT source_url, run_id, ingest_date, source_object_id, dq_fail FROM scoped
          WHERE coalesce(chapter_id, '') = '') AS reject
)
SELECT source_url, run_id, ingest_date, source_object_id,
       coalesce(earlier, later, registered) AS recovered_id,
       CASE WHEN earlier IS NOT NULL THEN 'EARLIER' WHEN later IS NOT NULL THEN 'LATER'
            WHEN registered IS NOT NULL THEN 'REGISTRY' ELSE 'NONE' END AS id_source,
       recovered_id IS NOT NULL AND dq_fail NOT LIKE '%INVALID_COORDINATES' AS releasable
FROM searched
