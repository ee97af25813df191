-- Merged gold with each row's point from the first source that has one.
WITH logged AS (
    SELECT DISTINCT ON (chapter_id) chapter_id, longitude, latitude
    FROM tagged JOIN gold USING (chapter_id)
    WHERE abs(longitude) <= 180 AND abs(latitude) <= 90
      AND abs(tagged.longitude_latitude - gold.longitude_latitude) <= 1e-9
    ORDER BY chapter_id, version DESC
), listed AS (
    SELECT DISTINCT ON (gold.chapter_id) gold.chapter_id, geom.x, geom.y
    FROM chapter_registry JOIN gold ON attrs.chapter_id = gold.chapter_id
    WHERE abs(geom.x) <= 180 AND abs(geom.y) <= 90
      AND abs(geom.x / nullif(geom.y, 0) - longitude_latitude) <= 1e-9
    ORDER BY gold.chapter_id, edited_at DESC, object_id DESC
), points AS (
    SELECT DISTINCT ON (chapter_id) * FROM (
        SELECT chapter_id, longitude, latitude, 'SILVER' AS found_in, 1 AS preference FROM silver
        UNION ALL SELECT *, 'BRONZE', 2 FROM logged
        UNION ALL SELECT *, 'REGISTRY', 3 FROM listed
    ) ORDER BY chapter_id, preference
)
SELECT gold.*, longitude, latitude, coalesce(found_in, 'NONE') AS point_source
FROM gold LEFT JOIN points USING (chapter_id)
