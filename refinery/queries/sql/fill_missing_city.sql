-- Each chapter without a city against every donor at about its latitude.
WITH chapters AS (
    SELECT *, upper(coalesce(city, '')) IN ('', 'UNKNOWN') AS lacks_city,
           latitude NOT IN (0, 90, -90) AS placed
    FROM silver
), offers AS (
    SELECT a.chapter_id, b.chapter_id AS donor_id, b.city AS suggested_city,
           round(2 * 6371000 * asin(sqrt(least(1,
               pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))))::INTEGER AS distance_m
    FROM chapters AS a JOIN chapters AS b
      ON a.state_code = b.state_code AND b.latitude BETWEEN a.latitude - 0.05 AND a.latitude + 0.05
    WHERE a.lacks_city AND NOT b.lacks_city AND a.placed AND b.placed
), nearest AS (
    SELECT DISTINCT ON (chapter_id) * FROM offers WHERE distance_m <= 5000
    ORDER BY distance_m, donor_id
)
SELECT chapter_id, donor_id, suggested_city, distance_m
FROM chapters LEFT JOIN nearest USING (chapter_id) WHERE lacks_city
