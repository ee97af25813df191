-- Every feature of every whole run. Payloads are equal as parsed JSON, not always as text.
SELECT raw_payload, source_url, run_id, ingest_date,
       raw_payload ->> '$.attributes.ChapterID' AS chapter_id,
       raw_payload ->> '$.attributes.OBJECTID' AS source_object_id
FROM landed
