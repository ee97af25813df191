-- Each object's own newest passing versions.
WITH own AS (
    SELECT DISTINCT ON (lower(object_name), chapter_id) * REPLACE (lower(object_name) AS object_name)
    FROM scoped JOIN feature_services USING (source_url)
    WHERE regexp_full_match(object_name, '[A-Za-z0-9_]+')
    ORDER BY chapter_id, version DESC
)
SELECT object_name, chapter_id, chapter_name, city, state, longitude_latitude,
       load_time AS lastloaddate, state_code
FROM own, parameters WHERE dq_status <> 'QUARANTINED'
