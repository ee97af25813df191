-- Each spelling of a state.
SELECT state, state_code, state_code IS NOT NULL AS in_scope, count(*) AS row_count,
       count(DISTINCT nullif(chapter_id, '')) AS chapter_count
FROM tagged GROUP BY state, state_code
