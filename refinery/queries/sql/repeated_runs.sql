WITH contents AS (
    SELECT source_url, run_id, run_at, run_no, count(*) AS row_count,
           list(raw_payload ORDER BY raw_payload) AS payloads
    FROM chapter_bronze JOIN runs USING (source_url, run_id) GROUP BY ALL
)
SELECT source_url, run_id, run_at, row_count, lag(run_id) OVER alike AS same_as_run_id,
       CASE WHEN lag(run_no) OVER alike = run_no - 1 THEN 'UNCHANGED' ELSE 'ROLLBACK' END
           AS repeat_kind
FROM contents
WINDOW alike AS (PARTITION BY source_url, payloads ORDER BY run_no)
QUALIFY same_as_run_id IS NOT NULL
