-- The direct members of attributes and geometry, by name and JSON type.
WITH parents AS (
    SELECT source_url, ingest_date, parent_name, json_extract(document, parent_name) AS parent
    FROM tagged, (VALUES ('attributes'), ('geometry')) AS names(parent_name)
    WHERE json_type(parent) = 'OBJECT'
), members AS (
    SELECT *, unnest(json_keys(parent)) AS member_name, unnest(json_type(parent, '$.*')) AS kind
    FROM parents
)
SELECT parent_name, member_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(kind) END AS json_type,
       count(*) AS row_count, count(DISTINCT source_url) AS service_count,
       min(ingest_date) AS first_seen, max(ingest_date) AS last_seen
FROM members GROUP BY ALL
