-- Each newest version under each of its reasons, for its state and for all.
WITH spread AS (
    SELECT unnest([state_code, 'ALL']) AS state_code,
           list_filter(string_split(dq_fail || '; ' || dq_warnings, '; '), lambda r: r <> '') AS reasons
    FROM latest
), based AS (
    SELECT *, count(*) OVER (PARTITION BY state_code) AS base FROM spread
)
SELECT state_code, reason, count(*) AS chapter_count, count(*) / base AS chapter_share
FROM based, unnest(list_append(reasons, 'ALL')) AS listed(reason)
WHERE len(reasons) > 0 GROUP BY state_code, reason, base
