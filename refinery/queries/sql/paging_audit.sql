-- Each run's outcome, with totals over the pages that were read.
SELECT run_id, outcome,
       count(*) FILTER (was_read) AS pages_read,
       count(*) FILTER (NOT was_read) AS pages_ignored,
       coalesce(sum(len(features)) FILTER (was_read), 0)::BIGINT AS feature_count,
       coalesce(list_unique(flatten(
           list(list_transform(features, lambda f: f ->> '$.attributes.OBJECTID')) FILTER (was_read)
       )), 0)::BIGINT AS object_count,
       sum(coalesce(elapsed_ms, 60000)) FILTER (was_read)::BIGINT AS total_ms
FROM paging JOIN run_outcomes USING (run_id)
GROUP BY run_id, outcome
