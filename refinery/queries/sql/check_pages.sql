-- Each page's verdict.
SELECT run_id, result_offset, verdict, len(features)::INTEGER AS feature_count, error_code
FROM page_verdicts
