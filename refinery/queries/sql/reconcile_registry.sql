-- The registry's active chapters in scope, beside silver.
WITH active AS (
    SELECT attrs.chapter_id, attrs.chapter_name AS their_name, attrs.city AS their_city,
           CASE WHEN upper(attrs.state) IN ('CA', 'CALIFORNIA') THEN 'CA'
                WHEN upper(attrs.state) IN ('OR', 'OREGON') THEN 'OR'
                WHEN upper(attrs.state) IN ('WA', 'WASHINGTON') THEN 'WA' END AS their_code,
           geom.x, geom.y, object_id, edited_at
    FROM chapter_registry WHERE attrs.status = 'ACTIVE' AND attrs.chapter_id <> ''
), expected AS (
    SELECT DISTINCT ON (chapter_id) * FROM active WHERE their_code IS NOT NULL
    ORDER BY edited_at DESC, object_id DESC
)
SELECT chapter_id,
       CASE WHEN dq_status IS NULL THEN 'MISSING' WHEN object_id IS NULL THEN 'SURPLUS'
            WHEN their_name IS NOT DISTINCT FROM chapter_name AND their_city IS NOT DISTINCT FROM city
             AND their_code = state_code AND abs(x - longitude) <= 1e-7 AND abs(y - latitude) <= 1e-7
                THEN 'MATCH'
            ELSE 'DIFFERENT' END AS finding,
       object_id
FROM expected FULL JOIN silver USING (chapter_id)
