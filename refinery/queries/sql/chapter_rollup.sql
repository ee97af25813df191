-- Merged gold by city, by state and in all.
WITH counted AS (
    SELECT ['CITY', 'STATE', NULL, 'ALL'][grouping(state_code, city_key) + 1] AS grain, state_code,
           city_key, count(*) AS chapter_count, count(*) FILTER (dq_status = 'WARNING') AS warned_count
    FROM (SELECT *, coalesce(nullif(upper(trim(city, ' ')), ''), 'UNKNOWN') AS city_key FROM gold)
    GROUP BY ROLLUP (state_code, city_key)
)
SELECT *, CASE WHEN grain = 'CITY'
               THEN rank() OVER (PARTITION BY grain, state_code ORDER BY chapter_count DESC)
          END::INTEGER AS city_rank
FROM counted
