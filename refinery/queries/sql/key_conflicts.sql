-- The ids with several rows in one run.
SELECT run_id, chapter_id, count(*) AS row_count, count(DISTINCT raw_payload) AS payload_count,
       count(DISTINCT source_object_id) AS object_count,
       CASE WHEN payload_count = 1 THEN 'REPEAT' WHEN object_count > 1 THEN 'SHARED_ID'
            ELSE 'EDITED' END AS conflict_kind
FROM tagged WHERE chapter_id <> '' GROUP BY run_id, chapter_id HAVING row_count > 1
