-- Each text field's values, counted.
WITH fields(field_name) AS (
    VALUES ('chapter_id'), ('chapter_name'), ('city'), ('state'), ('source_object_id')
), counted AS (
    SELECT field_name, value, count(*) AS n
    FROM (SELECT chapter_id, chapter_name, city, state, source_object_id FROM tagged)
    UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT field_name,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
       coalesce(sum(n) FILTER (value = ''), 0)::BIGINT AS empty_count,
       coalesce(sum(n) FILTER (value LIKE ' %' OR value LIKE '% '), 0)::BIGINT AS padded_count,
       count(value) AS distinct_count,
       max(length(value))::INTEGER AS max_length,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       max(n) FILTER (value IS NOT NULL) AS top_count
FROM fields LEFT JOIN counted USING (field_name) GROUP BY field_name
