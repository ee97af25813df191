-- What each landed run adds to bronze.
SELECT run_id, count(*) AS feature_count,
       count(DISTINCT raw_payload ->> '$.attributes.ChapterID') AS chapter_count,
       min(ingest_date) AS ingest_date
FROM landed GROUP BY run_id
