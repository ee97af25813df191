-- Each state's passing chapters and verdict.
SELECT state_code, count(chapter_id) AS row_count,
       CASE WHEN state_code = 'CA' AND row_count > 0 THEN 'OK'
            WHEN state_code = 'CA' THEN 'FAIL — CA missing when historically present'
            WHEN row_count = 0 THEN 'OK (zero is acceptable)'
            ELSE 'OK (' || row_count || ' rows)' END AS verdict
FROM (VALUES ('CA'), ('OR'), ('WA')) AS states(state_code) LEFT JOIN silver USING (state_code)
GROUP BY state_code
