-- Merged gold without the chapters that the registry has, but not as active.
SELECT * FROM gold
WHERE chapter_id IN (SELECT attrs.chapter_id FROM chapter_registry WHERE attrs.status = 'ACTIVE')
   OR NOT EXISTS (SELECT 1 FROM chapter_registry WHERE attrs.chapter_id = gold.chapter_id)
