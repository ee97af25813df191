-- The tables' sizes after bronze, after silver and after gold.
WITH passing AS (SELECT * FROM refreshed WHERE dq_status <> 'QUARANTINED'),
old_rows AS (
    SELECT lastloaddate = load_time AS stamped,
           chapter_id NOT IN (SELECT chapter_id FROM passing) AS kept
    FROM chapter_gold, parameters
), sizes AS (
    SELECT (SELECT count(*) FROM raw_rows) AS bronze_rows,
           (SELECT count(*) FROM passing) AS passed,
           (SELECT count(*) FROM refreshed) AS chapters,
           count(*) AS old, count(*) FILTER (stamped) AS old_stamped,
           count(*) FILTER (kept) AS kept, count(*) FILTER (kept AND stamped) AS kept_stamped
    FROM old_rows
)
SELECT attempt, bronze_rows,
       if(attempt > 1, passed, 0) AS silver_rows,
       if(attempt > 1, chapters - passed, 0) AS quarantine_rows,
       if(attempt > 2, kept + passed, old) AS gold_rows,
       if(attempt > 2, kept_stamped + passed, old_stamped) AS gold_restamped
FROM (VALUES (1), (2), (3)) AS attempts(attempt), sizes
