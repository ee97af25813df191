-- Consecutive sightings with equal values form one version.
WITH marked AS (
    SELECT *, (chapter_name, city, state_code, longitude, latitude) AS tracked,
           tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY chapter_id ORDER BY ingest_date)
               AS starts
    FROM sightings
), numbered AS (
    SELECT *, (sum(starts::INTEGER) OVER (PARTITION BY chapter_id ORDER BY ingest_date))::INTEGER
               AS version_no
    FROM marked
)
SELECT chapter_id, version_no, chapter_name, city, state_code, longitude, latitude,
       min(ingest_date) AS valid_from,
       lead(min(ingest_date)) OVER (PARTITION BY chapter_id ORDER BY version_no) AS valid_to,
       count(*) AS sighting_count
FROM numbered GROUP BY chapter_id, version_no, chapter_name, city, state_code, longitude, latitude
