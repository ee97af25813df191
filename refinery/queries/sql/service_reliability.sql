-- Each service's runs and requests. A run counts for the service of the last page that was read.
SELECT source_url,
       count(*) FILTER (result_offset = last_offset) AS runs,
       count(*) FILTER (result_offset = last_offset AND outcome IN ('COMPLETE', 'CAPPED'))
           AS runs_landed,
       count(*) FILTER (result_offset = last_offset AND outcome = 'CAPPED') AS runs_capped,
       count(*) AS requests,
       count(*) FILTER (verdict NOT IN ('FULL', 'SHORT')) AS bad_responses,
       avg(coalesce(elapsed_ms, 60000)) AS mean_ms,
       max(coalesce(elapsed_ms, 60000)) AS max_ms,
       (min(nullif(len(features), 0))
           FILTER (result_offset = last_offset AND outcome = 'CAPPED'))::INTEGER AS page_limit
FROM paging JOIN run_outcomes USING (run_id)
GROUP BY source_url
