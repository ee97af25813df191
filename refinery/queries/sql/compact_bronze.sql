-- All recent rows, and the older ones that are their chapter's newest version.
SELECT raw_payload, source_url, run_id, ingest_date
FROM chapter_bronze, parameters WHERE ingest_date >= cutoff
UNION ALL
SELECT raw_payload, source_url, run_id, ingest_date
FROM latest, parameters WHERE ingest_date < cutoff
