-- Each id takes over its neighbours' least label until none changes.
WITH RECURSIVE uses AS (
    SELECT DISTINCT source_url, source_object_id, chapter_id FROM tagged WHERE chapter_id <> ''
), links AS (
    SELECT DISTINCT a.chapter_id AS one, b.chapter_id AS other
    FROM uses AS a JOIN uses AS b USING (source_url, source_object_id)
), labels(chapter_id, cluster_id) USING KEY (chapter_id) AS (
    SELECT DISTINCT chapter_id, chapter_id FROM uses
    UNION ALL
    SELECT other, min(changed.cluster_id)
    FROM labels AS changed JOIN links ON one = changed.chapter_id
    JOIN recurring.labels AS known ON known.chapter_id = other
    WHERE changed.cluster_id < known.cluster_id GROUP BY other
)
SELECT chapter_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM labels
