-- A point is inside an outline if an odd number of its edges lie to the east.
WITH edges AS (
    SELECT state_code AS code, outline[n] AS a, outline[n % len(outline) + 1] AS b
    FROM state_settings, unnest(range(1, len(outline) + 1)) AS corners(n)
    WHERE len(outline) >= 3
      AND list_bool_and(list_transform(outline, lambda c: (isfinite(c.x) AND isfinite(c.y)) IS TRUE))
), passing AS (
    SELECT * FROM tagged WHERE dq_status <> 'QUARANTINED'
), inside AS (
    SELECT longitude, latitude, code
    FROM (SELECT DISTINCT longitude, latitude FROM passing)
    JOIN edges ON (a.y > latitude) <> (b.y > latitude)
              AND longitude < a.x + (b.x - a.x) * (latitude - a.y) / (b.y - a.y)
    GROUP BY ALL HAVING count(*) % 2 = 1
), located AS (
    SELECT longitude, latitude, min(code) AS located_code FROM inside GROUP BY ALL
)
SELECT chapter_id, state_code AS stated_code, located_code, count(*) AS row_count,
       CASE WHEN state_code = located_code THEN 'MATCH' WHEN state_code IS NOT NULL THEN 'MISPLACED'
            WHEN located_code IN ('CA', 'OR', 'WA') THEN 'RECOVERABLE' ELSE 'OUT_OF_SCOPE' END AS finding
FROM passing LEFT JOIN located USING (longitude, latitude)
GROUP BY chapter_id, state_code, located_code
