-- The first five rows, newest first.
SELECT (row_number() OVER (
           ORDER BY ingest_date DESC, run_id DESC, raw_payload NULLS LAST, source_url
       ))::INTEGER AS row_no, raw_payload, source_url, run_id, ingest_date
FROM chapter_bronze QUALIFY row_no <= 5
