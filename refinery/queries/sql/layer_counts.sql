-- The size of each layer after a publication.
SELECT 'bronze' AS layer, count(*) AS row_count FROM chapter_bronze
UNION ALL SELECT 'silver', count(*) FROM silver
UNION ALL SELECT 'quarantine', count(*) FROM latest WHERE dq_status = 'QUARANTINED'
UNION ALL SELECT 'gold', count(*) FROM gold
UNION ALL SELECT 'view', count(*) FROM gold
