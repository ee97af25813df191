-- The steps that several definitions build on. A statement only evaluates those that it uses.
WITH RECURSIVE
parameters AS (
    SELECT 'refine-1' AS ingest_run_id, TIMESTAMPTZ '2026-05-01 00:00:00+00' AS load_time,
           TIMESTAMPTZ '2026-03-01 00:00:00+00' AS cutoff
),

-- Pages, each once, with their verdicts.
page_documents AS (
    SELECT DISTINCT ON (run_id, result_offset) *,
           CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END
               AS document
    FROM api_pages
),
page_verdicts AS (
    SELECT *,
           CASE WHEN http_status IS NULL THEN 'NO_RESPONSE'
                WHEN http_status >= 400 THEN 'HTTP_ERROR'
                WHEN document IS NULL THEN 'NOT_JSON'
                WHEN json_exists(document, '$.error') THEN 'API_ERROR'
                WHEN json_type(document, '$.features') <> 'ARRAY' THEN 'BAD_FEATURES'
                WHEN coalesce(json_array_length(document, '$.features'), 0) < page_size THEN 'SHORT'
                ELSE 'FULL' END AS verdict,
           CASE WHEN verdict IN ('SHORT', 'FULL') THEN json_extract(document, '$.features[*]') END
               AS features,
           CASE WHEN verdict = 'API_ERROR'
                 AND json_type(document, '$.error.code') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(document ->> '$.error.code' AS BIGINT) END AS error_code
    FROM page_documents
),
paging AS (
    SELECT *,
           count(*) FILTER (verdict <> 'FULL') OVER earlier = 0 AS was_read,
           result_offset <> coalesce(sum(page_size) OVER earlier, 0) AS misplaced
    FROM page_verdicts
    WINDOW earlier AS (
        PARTITION BY run_id ORDER BY result_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
),
run_outcomes AS (
    SELECT run_id,
           max(result_offset) AS last_offset,
           arg_max(verdict, result_offset) AS last_verdict,
           arg_max_null(error_code, result_offset) AS error_code,
           CASE WHEN bool_or(misplaced) THEN 'GAP'
                WHEN last_verdict = 'FULL' THEN 'UNFINISHED'
                WHEN last_verdict <> 'SHORT' THEN 'FAILED'
                WHEN bool_or(verdict = 'SHORT'
                             AND json_extract(document, '$.exceededTransferLimit')::VARCHAR = 'true')
                    THEN 'CAPPED'
                ELSE 'COMPLETE' END AS outcome
    FROM paging WHERE was_read GROUP BY run_id
),
landed AS (
    SELECT unnest(features)::VARCHAR AS raw_payload, source_url, run_id, run_at AS ingest_date,
           result_offset, (generate_subscripts(features, 1) - 1)::INTEGER AS feature_no
    FROM paging
    WHERE was_read
      AND run_id IN (SELECT run_id FROM run_outcomes WHERE outcome IN ('COMPLETE', 'CAPPED'))
),

-- The raw log and, apart from it, the rows that the pages would add. Both flattened and tagged.
raw_rows AS NOT MATERIALIZED (
    SELECT raw_payload, source_url, run_id, ingest_date, false AS is_new FROM chapter_bronze
    UNION ALL
    SELECT raw_payload, source_url, run_id, ingest_date, true FROM landed
    WHERE run_id NOT IN (SELECT run_id FROM chapter_bronze)
),
raw_fields AS NOT MATERIALIZED (
    SELECT *,
           CASE WHEN json_valid(raw_payload)
                THEN CASE WHEN json_type(raw_payload) = 'OBJECT' THEN raw_payload END END AS document,
           document ->> '$.attributes.ChapterID' AS chapter_id,
           document ->> '$.attributes.University_Chapter' AS chapter_name,
           document ->> '$.attributes.City' AS city,
           document ->> '$.attributes.State' AS state,
           document ->> '$.attributes.OBJECTID' AS source_object_id,
           TRY_CAST(document ->> '$.geometry.x' AS DOUBLE) AS longitude,
           TRY_CAST(document ->> '$.geometry.y' AS DOUBLE) AS latitude
    FROM raw_rows
),
raw_tagged AS NOT MATERIALIZED (
    SELECT *,
           CASE WHEN upper(state) IN ('CA', 'CALIFORNIA') THEN 'CA'
                WHEN upper(state) IN ('OR', 'OREGON') THEN 'OR'
                WHEN upper(state) IN ('WA', 'WASHINGTON') THEN 'WA' END AS state_code,
           concat_ws('; ',
               CASE WHEN coalesce(chapter_id, '') = '' THEN 'FAIL: chapter_id missing' END,
               CASE WHEN (abs(longitude) <= 180 AND abs(latitude) <= 90) IS NOT TRUE
                    THEN 'FAIL: INVALID_COORDINATES' END) AS dq_fail,
           concat_ws('; ',
               CASE WHEN coalesce(chapter_name, '') = '' THEN 'MISSING_OR_UNKNOWN_CHAPTER_NAME' END,
               CASE WHEN state IS NULL THEN 'MISSING_OR_UNKNOWN_STATE' END,
               CASE WHEN upper(coalesce(city, '')) IN ('', 'UNKNOWN')
                    THEN 'MISSING_OR_UNKNOWN_CITY' END) AS dq_warnings,
           CASE WHEN dq_fail <> '' THEN 'QUARANTINED' WHEN dq_warnings <> '' THEN 'WARNING'
                ELSE 'OK' END AS dq_status,
           longitude / nullif(latitude, 0) AS longitude_latitude,
           CASE WHEN regexp_full_match(source_object_id, '[0-9]{1,18}')
                THEN source_object_id::BIGINT ELSE -1 END AS object_no,
           -- A row's place among all versions: the greater, the newer.
           (ingest_date, run_id, object_no, raw_payload, source_url) AS version
    FROM raw_fields
),
tagged AS (SELECT * FROM raw_tagged WHERE NOT is_new),
scoped AS (SELECT * FROM tagged WHERE state_code IS NOT NULL),

-- Silver and gold, from the log alone.
latest AS (SELECT DISTINCT ON (chapter_id) * FROM scoped ORDER BY chapter_id, version DESC),
silver AS (SELECT * FROM latest WHERE dq_status <> 'QUARANTINED'),
incoming AS (
    SELECT chapter_id, chapter_name, city, state, longitude_latitude, load_time AS lastloaddate,
           state_code, dq_warnings, dq_status
    FROM silver, parameters
),
gold AS (
    SELECT * FROM incoming
    UNION ALL
    SELECT * FROM chapter_gold ANTI JOIN incoming USING (chapter_id)
),

-- The newest versions once the pages have landed too.
refreshed AS (
    SELECT DISTINCT ON (chapter_id) * FROM raw_tagged WHERE state_code IS NOT NULL
    ORDER BY chapter_id, version DESC
),

-- Each service's runs in order, and each chapter's row at each instant.
runs AS (
    SELECT source_url, run_id, min(ingest_date) AS run_at,
           row_number() OVER (PARTITION BY source_url ORDER BY min(ingest_date), run_id) AS run_no
    FROM chapter_bronze GROUP BY source_url, run_id
),
sightings AS (
    SELECT DISTINCT ON (chapter_id, ingest_date) * FROM scoped WHERE chapter_id <> ''
    ORDER BY chapter_id, ingest_date, version DESC
)
