-- The runs that do not end on a good short page without a gap.
SELECT run_id, outcome, last_offset, last_verdict, error_code
FROM run_outcomes WHERE outcome NOT IN ('COMPLETE', 'CAPPED')
