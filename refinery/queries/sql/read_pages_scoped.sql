-- The landed features whose state is exactly one of the three codes.
SELECT run_id, result_offset, feature_no,
       raw_payload ->> '$.attributes.ChapterID' AS chapter_id,
       raw_payload ->> '$.attributes.State' AS state,
       raw_payload ->> '$.attributes.OBJECTID' AS source_object_id
FROM landed WHERE state IN ('CA', 'OR', 'WA')
