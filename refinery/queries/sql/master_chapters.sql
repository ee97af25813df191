-- Every id that the pairs of duplicates reach from each chapter, and the best values among them.
WITH RECURSIVE duplicate_pairs AS MATERIALIZED {near_duplicates}, links AS (
    SELECT chapter_id_a AS one, chapter_id_b AS other FROM duplicate_pairs
    UNION ALL
    SELECT chapter_id_b, chapter_id_a FROM duplicate_pairs
), reach(own_id, chapter_id) AS (
    SELECT chapter_id, chapter_id FROM silver
    UNION
    SELECT own_id, other FROM reach JOIN links ON one = chapter_id
)
SELECT own_id AS chapter_id,
       coalesce(min(published_id), min(reach.chapter_id)) AS master_id, count(*) AS group_size,
       first(chapter_name ORDER BY version DESC) AS chapter_name,
       first(city ORDER BY version DESC) FILTER (upper(city) NOT IN ('', 'UNKNOWN')) AS city,
       first(state_code ORDER BY version DESC) AS state_code,
       first(longitude ORDER BY version DESC) AS longitude,
       first(latitude ORDER BY version DESC) AS latitude
FROM reach JOIN silver USING (chapter_id)
LEFT JOIN (SELECT chapter_id AS published_id FROM chapter_gold) ON published_id = reach.chapter_id
GROUP BY own_id
