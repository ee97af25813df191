-- Every newest version against every rule of the table.
WITH tested AS (
    SELECT chapter_id, rule_no, severity, reason, test_kind, banned,
           CASE WHEN NOT isnan(low) THEN low END AS lowest,
           CASE WHEN NOT isnan(high) THEN high END AS highest,
           field_name IN ('chapter_id', 'chapter_name', 'city', 'state', 'source_object_id') AS is_text,
           field_name IN ('longitude', 'latitude') AS is_number,
           CASE field_name WHEN 'chapter_id' THEN chapter_id WHEN 'chapter_name' THEN chapter_name
                WHEN 'city' THEN city WHEN 'state' THEN state
                WHEN 'source_object_id' THEN source_object_id END AS text,
           nullif(CASE field_name WHEN 'longitude' THEN longitude WHEN 'latitude' THEN latitude END,
                  'NaN'::DOUBLE) AS number,
           CASE test_kind
                WHEN 'required' THEN is_text AND coalesce(text, '') = '' OR is_number AND number IS NULL
                WHEN 'bounds' THEN number < lowest OR number > highest
                WHEN 'length' THEN length(text) < lowest OR length(text) > highest
                WHEN 'banned'
                    THEN list_contains(list_transform(banned, lambda b: upper(b)), upper(text))
           END AS fired
    FROM latest LEFT JOIN quality_rules ON true
)
SELECT chapter_id,
       coalesce(string_agg(reason, '; ' ORDER BY rule_no) FILTER (fired AND severity = 'FAIL'), '')
           AS dq_fail,
       coalesce(string_agg(reason, '; ' ORDER BY rule_no) FILTER (fired AND severity = 'WARN'), '')
           AS dq_warnings,
       CASE WHEN bool_or(fired AND severity = 'FAIL') THEN 'QUARANTINED'
            WHEN bool_or(fired AND severity = 'WARN') THEN 'WARNING' ELSE 'OK' END AS dq_status
FROM tested GROUP BY chapter_id
