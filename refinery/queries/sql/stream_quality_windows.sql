-- Every row in the seven windows that start on its day and on the six before.
SELECT timezone('UTC', date_trunc('day', timezone('UTC', ingest_date)) - to_days(back::INTEGER))
           AS window_start,
       coalesce(tagged.state_code, 'OTHER') AS state_code, count(*) AS row_count,
       count(*) FILTER (dq_status = 'QUARANTINED') AS rows_quarantined,
       count(*) FILTER (dq_status = 'WARNING') AS rows_warned,
       rows_quarantined / row_count AS reject_rate
FROM tagged, range(7) AS days(back) GROUP BY 1, 2
