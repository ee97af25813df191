-- The newest versions under each field's latest correction, tagged again.
WITH fixes AS (
    SELECT chapter_id, count(DISTINCT correction_id) AS fix_count,
           arg_max(chapter_name, (made_at, correction_id)) AS new_name,
           arg_max(city, (made_at, correction_id)) AS new_city,
           arg_max(longitude, (made_at, correction_id)) AS new_longitude,
           arg_max(latitude, (made_at, correction_id)) AS new_latitude
    FROM chapter_corrections WHERE chapter_id <> '' GROUP BY chapter_id
), corrected AS (
    SELECT chapter_id, coalesce(new_name, chapter_name) AS chapter_name,
           coalesce(new_city, city) AS city, state_code,
           coalesce(new_longitude, longitude) AS longitude, coalesce(new_latitude, latitude) AS latitude,
           dq_status AS status_before, coalesce(fix_count, 0) AS fix_count
    FROM latest LEFT JOIN fixes USING (chapter_id)
)
SELECT * EXCLUDE (fix_count),
       concat_ws('; ',
           CASE WHEN coalesce(chapter_id, '') = '' THEN 'FAIL: chapter_id missing' END,
           CASE WHEN (abs(longitude) <= 180 AND abs(latitude) <= 90) IS NOT TRUE
                THEN 'FAIL: INVALID_COORDINATES' END) AS dq_fail,
       concat_ws('; ',
           CASE WHEN coalesce(chapter_name, '') = '' THEN 'MISSING_OR_UNKNOWN_CHAPTER_NAME' END,
           CASE WHEN upper(coalesce(city, '')) IN ('', 'UNKNOWN') THEN 'MISSING_OR_UNKNOWN_CITY' END)
           AS dq_warnings,
       CASE WHEN dq_fail <> '' THEN 'QUARANTINED' WHEN dq_warnings <> '' THEN 'WARNING' ELSE 'OK' END
           AS dq_status,
       fix_count AS correction_count
FROM corrected
