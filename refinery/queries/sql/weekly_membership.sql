-- Each week's roster, refined from the services' current runs, against that of the week before.
WITH weeks AS (
    SELECT monday, row_number() OVER (ORDER BY monday) AS week_no
    FROM (SELECT DISTINCT date_trunc('week', timezone('UTC', ingest_date)) AS monday FROM chapter_bronze)
), current_runs AS (
    SELECT DISTINCT ON (week_no, source_url) week_no, source_url, run_id
    FROM weeks JOIN runs ON timezone('UTC', run_at) < monday + INTERVAL 7 DAY
    ORDER BY week_no, source_url, run_no DESC
), newest AS (
    SELECT DISTINCT ON (week_no, chapter_id) *, document ->> '$.attributes.Members' AS members_text
    FROM scoped JOIN current_runs USING (source_url, run_id) ORDER BY week_no, chapter_id, version DESC
), rosters AS (
    SELECT week_no, state_code, chapter_id,
           CASE WHEN regexp_full_match(members_text, '[0-9]{1,9}') THEN members_text::BIGINT ELSE 0 END
               AS members
    FROM newest WHERE dq_status <> 'QUARANTINED'
), compared AS (
    SELECT * FROM rosters
    FULL JOIN (SELECT week_no + 1 AS week_no, state_code, chapter_id, members AS were FROM rosters)
        USING (week_no, state_code, chapter_id)
)
SELECT monday::DATE AS week_start, state_code, count(members) AS chapter_count,
       coalesce(sum(members), 0)::BIGINT AS member_count,
       count(members) FILTER (were IS NULL) AS chapters_gained,
       coalesce(sum(members) FILTER (were IS NULL), 0)::BIGINT AS members_gained,
       count(were) FILTER (members IS NULL) AS chapters_lost,
       coalesce(sum(were) FILTER (members IS NULL), 0)::BIGINT AS members_lost,
       coalesce(sum(members - were), 0)::BIGINT AS member_change
FROM (SELECT * FROM weeks, (VALUES ('CA'), ('OR'), ('WA')) AS states(state_code))
LEFT JOIN compared USING (week_no, state_code)
GROUP BY monday, state_code
