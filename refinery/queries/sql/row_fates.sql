-- Every raw row's fate, counted per day.
WITH fates AS (
    SELECT timezone('UTC', ingest_date)::DATE AS ingest_day,
           CASE WHEN document IS NULL THEN 'unreadable' WHEN state_code IS NULL THEN 'out_of_scope'
                WHEN row_number() OVER (PARTITION BY state_code IS NULL, chapter_id ORDER BY version DESC) > 1
                    THEN 'superseded'
                ELSE dq_status END AS fate
    FROM tagged
)
SELECT ingest_day, count(*) AS rows_landed,
       count(*) FILTER (fate = 'unreadable') AS rows_unreadable,
       count(*) FILTER (fate = 'out_of_scope') AS rows_out_of_scope,
       count(*) FILTER (fate = 'superseded') AS rows_superseded,
       count(*) FILTER (fate = 'QUARANTINED') AS rows_quarantined,
       count(*) FILTER (fate = 'WARNING') AS rows_warned,
       count(*) FILTER (fate = 'OK') AS rows_ok
FROM fates GROUP BY ingest_day
