-- Each configured or delivering service, against the newest row of the log.
WITH delivered AS (
    SELECT source_url, count(DISTINCT run_id) AS runs, max(ingest_date) AS last_ingest
    FROM chapter_bronze GROUP BY source_url
)
SELECT source_url, coalesce(runs, 0) AS run_count, last_ingest,
       CASE WHEN object_name IS NULL THEN 'UNLISTED' WHEN runs IS NULL THEN 'NEVER'
            WHEN coalesce(poll_days, 0) < 1 THEN 'UNSCHEDULED'
            WHEN epoch_us(max(last_ingest) OVER ()) - epoch_us(last_ingest)
                 > poll_days::HUGEINT * 2 * 86400000000 THEN 'STALE'
            ELSE 'FRESH' END AS verdict
FROM delivered FULL JOIN feature_services USING (source_url)
