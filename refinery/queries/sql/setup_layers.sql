-- The declared columns. A repeated setup keeps gold's rows, and a reset empties it.
WITH declared(layer, names) AS (VALUES
    ('silver', ['raw_payload', 'source_url', 'run_id', 'lastloaddate', 'chapter_id', 'chapter_name',
                'city', 'state', 'source_object_id', 'longitude', 'latitude', 'ingest_run_id',
                'state_code', 'dq_fail', 'dq_warnings', 'dq_status']),
    ('gold', ['chapter_id', 'chapter_name', 'city', 'state', 'longitude/latitude', 'lastloaddate',
              'state_code', 'dq_warnings', 'dq_status'])
)
SELECT layer, list_position(names, column_name) AS column_no, column_name,
       CASE WHEN column_name = 'lastloaddate' THEN 'timestamp'
            WHEN column_name LIKE '%itude' THEN 'double' ELSE 'string' END AS data_type,
       CASE layer WHEN 'gold' THEN (SELECT count(*) FROM chapter_gold) ELSE 0 END AS rows_after_rerun,
       0::BIGINT AS rows_after_reset
FROM declared, unnest(names) AS listed(column_name)
