WITH strays AS (
    SELECT chapter_id, upper(state) AS spelling FROM tagged
    WHERE state_code IS NULL AND state <> '' AND chapter_id <> ''
),
spellings AS (
    SELECT spelling, count(*) AS row_count, count(DISTINCT chapter_id) AS chapter_count
    FROM strays GROUP BY spelling
),
homes AS (
    SELECT chapter_id, min(state_code) AS home FROM scoped
    GROUP BY chapter_id HAVING count(DISTINCT state_code) = 1
),
winners AS (
    SELECT spelling, home, count(DISTINCT chapter_id) AS votes
    FROM strays JOIN homes USING (chapter_id) GROUP BY spelling, home
    QUALIFY row_number() OVER (PARTITION BY spelling ORDER BY votes DESC) = 1
)
SELECT spelling, row_count, chapter_count, coalesce(votes, 0) AS votes,
       CASE WHEN 2 * votes > chapter_count THEN home END AS suggested_code
FROM spellings LEFT JOIN winners USING (spelling)
