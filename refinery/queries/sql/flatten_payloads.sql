-- Every raw row as typed columns.
SELECT source_url, run_id, ingest_date, chapter_id, chapter_name, city, state, source_object_id,
       longitude, latitude
FROM tagged
