WITH dated AS (
    SELECT *, document ->> '$.attributes.EditDate' AS millis,
           CASE WHEN regexp_full_match(millis, '[0-9]{1,13}')
                THEN make_timestamptz(millis::BIGINT * 1000) END AS edited_at
    FROM scoped WHERE chapter_id <> ''
)
SELECT chapter_id, source_url, run_id, edited_at,
       first_value(edited_at) OVER by_edit AS last_edited_at,
       first_value(run_id) OVER by_edit AS last_edit_run_id
FROM dated
WINDOW by_edit AS (
    PARTITION BY chapter_id, source_url, source_object_id
    ORDER BY edited_at DESC NULLS LAST, ingest_date DESC, run_id DESC
)
QUALIFY row_number() OVER (PARTITION BY chapter_id ORDER BY version DESC) = 1
    AND edited_at < last_edited_at
