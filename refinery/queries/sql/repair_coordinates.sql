-- The newest versions that fail for their point, and how each can be read instead.
WITH judged AS (
    SELECT chapter_id, longitude AS x, latitude AS y,
           CASE WHEN abs(x) <= 90 AND abs(y) <= 180 THEN 'SWAPPED'
                WHEN abs(x) BETWEEN 1000 AND 20037508 AND abs(y) BETWEEN 1000 AND 20037508
                    THEN 'MERCATOR'
                ELSE 'NONE' END AS repair_kind
    FROM latest WHERE contains(dq_fail, 'FAIL: INVALID_COORDINATES')
)
SELECT chapter_id, repair_kind,
       CASE repair_kind WHEN 'SWAPPED' THEN y WHEN 'MERCATOR' THEN degrees(x / 6378137) END AS longitude,
       CASE repair_kind WHEN 'SWAPPED' THEN x WHEN 'MERCATOR' THEN degrees(atan(sinh(y / 6378137))) END
           AS latitude,
       repair_kind <> 'NONE' AND coalesce(chapter_id, '') <> '' AS releasable
FROM judged
