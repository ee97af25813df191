-- Silver's values, which must survive the files unchanged.
SELECT chapter_id, chapter_name, city, longitude, latitude, state_code FROM silver
