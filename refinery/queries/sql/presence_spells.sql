-- Within a spell, run numbers and a chapter's own listings advance together.
WITH listed AS (
    SELECT DISTINCT source_url, chapter_id, run_id, run_no,
           run_no - dense_rank() OVER (PARTITION BY source_url, chapter_id ORDER BY run_no) AS missed
    FROM tagged JOIN runs USING (source_url, run_id) WHERE chapter_id <> ''
), spells AS (
    SELECT source_url, chapter_id,
           (row_number() OVER (PARTITION BY source_url, chapter_id ORDER BY missed))::INTEGER AS spell_no,
           arg_min(run_id, run_no) AS first_run_id, arg_max(run_id, run_no) AS last_run_id,
           count(*) AS run_count, max(run_no) + 1 AS run_no
    FROM listed GROUP BY source_url, chapter_id, missed
)
SELECT spells.* EXCLUDE (run_no), run_at AS ended_at
FROM spells LEFT JOIN runs USING (source_url, run_no)
