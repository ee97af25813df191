-- Corrections of a point within 14 days after a reject of the same chapter.
SELECT DISTINCT correction_id, run_id, ingest_date, chapter_id, made_at
FROM scoped JOIN chapter_corrections AS fix USING (chapter_id)
WHERE dq_status = 'QUARANTINED' AND chapter_id <> ''
  AND coalesce(fix.longitude, fix.latitude) IS NOT NULL
  AND epoch_us(made_at) - epoch_us(ingest_date) BETWEEN 0 AND 14 * 86400000000
