-- Every raw row's tags.
SELECT run_id, chapter_id, source_object_id, dq_fail, dq_warnings, dq_status FROM tagged
