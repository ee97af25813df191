-- Each published id, walked step by step until its chain ends or meets itself.
WITH RECURSIVE entries AS (
    SELECT DISTINCT ON (attrs.chapter_id) attrs.chapter_id AS id,
           nullif(attrs.merged_into, '') AS successor
    FROM chapter_registry WHERE attrs.chapter_id IS NOT NULL ORDER BY edited_at DESC, object_id DESC
), walks(chapter_id, id, passed) AS (
    SELECT chapter_id, chapter_id, []::VARCHAR[] FROM chapter_gold
    UNION ALL
    SELECT chapter_id, successor, list_append(passed, id) FROM walks JOIN entries USING (id)
    WHERE successor IS NOT NULL AND NOT list_contains(passed, id)
), ends AS (
    SELECT DISTINCT ON (chapter_id) *, list_contains(passed, id) AS loops
    FROM walks ORDER BY len(passed) DESC
)
SELECT chapter_id,
       CASE WHEN loops THEN 'LOOP' WHEN id NOT IN (SELECT id FROM entries) THEN 'UNKNOWN'
            WHEN len(passed) = 0 THEN 'SELF' ELSE 'MERGED' END AS outcome,
       CASE WHEN NOT loops THEN id END AS final_id,
       CASE WHEN NOT loops THEN len(passed)::INTEGER END AS hops
FROM ends
