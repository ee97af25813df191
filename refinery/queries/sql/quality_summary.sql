-- The newest versions, counted by status.
SELECT count(*) AS rows_in,
       count(*) FILTER (dq_status = 'QUARANTINED') AS rows_quarantined,
       count(*) FILTER (dq_status = 'WARNING') AS rows_warned,
       count(*) FILTER (dq_status = 'OK') AS rows_ok,
       rows_warned + rows_ok AS rows_passing
FROM latest
