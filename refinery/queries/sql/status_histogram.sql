-- The newest versions, with one row per status.
SELECT dq_status, count(*) AS row_count FROM latest GROUP BY dq_status ORDER BY dq_status
