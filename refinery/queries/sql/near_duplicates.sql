-- Every pair at about the same latitude. DuckDB counts edits in bytes, so each pair's characters
-- are first mapped to single-byte ones.
WITH named AS (
    SELECT *, lower(trim(chapter_name, ' ')) AS name
    FROM silver WHERE chapter_name <> '' AND latitude NOT IN (0, 90, -90)
), pairs AS (
    SELECT a.chapter_id AS chapter_id_a, b.chapter_id AS chapter_id_b, a.name AS name_a, b.name AS name_b,
           round(2 * 6371000 * asin(sqrt(least(1,
               pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))))::INTEGER AS distance_m
    FROM named AS a JOIN named AS b ON b.latitude BETWEEN a.latitude - 0.001 AND a.latitude + 0.001
    WHERE a.chapter_id < b.chapter_id
), close AS (
    SELECT *, array_to_string(list_distinct(regexp_extract_all(name_a || name_b, '(?s).')), '') AS used,
           array_to_string(list_transform(range(1, 128), lambda n: chr(n::INTEGER)), '') AS plain
    FROM pairs WHERE distance_m <= 100
)
SELECT chapter_id_a, chapter_id_b, distance_m,
       levenshtein(translate(name_a, used, plain), translate(name_b, used, plain))::INTEGER AS name_edits
FROM close WHERE name_edits <= 2
