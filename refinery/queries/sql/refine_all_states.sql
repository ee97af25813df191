-- The newest versions under the settings' spellings, counted per configured state.
WITH claims AS (
    SELECT state_code, upper(unnest(list_append(coalesce(aliases, []), state_code))) AS spelling
    FROM state_settings
), spellings AS (
    SELECT spelling, min(state_code) AS code FROM claims
    GROUP BY spelling HAVING count(DISTINCT state_code) = 1
), wider AS (
    SELECT DISTINCT ON (chapter_id) code AS state_code, dq_status
    FROM tagged JOIN spellings ON upper(state) = spelling ORDER BY chapter_id, version DESC
)
SELECT state_code,
       count(*) FILTER (dq_status = 'OK') AS rows_ok,
       count(*) FILTER (dq_status = 'WARNING') AS rows_warned,
       count(*) FILTER (dq_status = 'QUARANTINED') AS rows_quarantined,
       CASE WHEN must_have_rows AND rows_ok + rows_warned = 0 THEN 'FAIL' ELSE 'OK' END AS verdict
FROM state_settings LEFT JOIN wider USING (state_code)
GROUP BY state_code, must_have_rows
