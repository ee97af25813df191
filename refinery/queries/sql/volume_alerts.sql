-- Each run's passing chapters per state, against the service's earlier runs.
WITH volumes AS (
    SELECT source_url, run_id, run_no, state_code, count(DISTINCT chapter_id) AS chapter_count
    FROM (SELECT * FROM runs, (VALUES ('CA'), ('OR'), ('WA')) AS states(state_code))
    LEFT JOIN (SELECT * FROM scoped WHERE dq_status <> 'QUARANTINED')
        USING (source_url, run_id, state_code)
    GROUP BY ALL
)
SELECT source_url, run_id, state_code, chapter_count,
       avg(chapter_count) OVER (service ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS baseline,
       CASE WHEN run_no = 1 THEN 'FIRST'
            WHEN state_code = 'CA' AND chapter_count = 0 AND max(chapter_count) OVER service > 0
                THEN 'MISSING'
            WHEN chapter_count < baseline / 2 THEN 'DROP' ELSE 'OK' END AS verdict
FROM volumes WINDOW service AS (PARTITION BY source_url, state_code ORDER BY run_no)
