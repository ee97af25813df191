-- Rejected sightings that the same later sighting repairs form one episode.
WITH rejected AS (
    SELECT chapter_id, ingest_date,
           min(ingest_date) FILTER (dq_status <> 'QUARANTINED')
               OVER (PARTITION BY chapter_id ORDER BY ingest_date DESC) AS repaired_at
    FROM sightings QUALIFY dq_status = 'QUARANTINED'
)
SELECT chapter_id, min(ingest_date) AS started_at, count(*) AS sighting_count, repaired_at,
       (epoch_us(repaired_at) - epoch_us(started_at)) // 3600000000 AS hours_to_repair
FROM rejected GROUP BY chapter_id, repaired_at
