-- Each run, refined on its own.
WITH chosen AS (
    SELECT DISTINCT ON (source_url, run_id, chapter_id) * FROM scoped ORDER BY version DESC
), landed_rows AS (
    SELECT source_url, run_id, count(*) AS rows_landed FROM chapter_bronze GROUP BY ALL
), scored AS (
    SELECT source_url, run_id, run_at, rows_landed, count(dq_status) AS rows_in,
           count(*) FILTER (dq_status = 'QUARANTINED') AS rows_quarantined,
           count(*) FILTER (dq_status = 'WARNING') AS rows_warned,
           rows_quarantined / nullif(rows_in, 0) AS reject_rate
    FROM runs JOIN landed_rows USING (source_url, run_id) LEFT JOIN chosen USING (source_url, run_id)
    GROUP BY source_url, run_id, run_at, rows_landed
)
SELECT *, lag(reject_rate) OVER (PARTITION BY source_url ORDER BY run_at, run_id) AS previous_rate
FROM scored
