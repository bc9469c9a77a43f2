-- The faulty rows of each date text.
SELECT
    wthr_date,
    coalesce(
        regexp_full_match(wthr_date, '\d{4}-\d\d-\d\d')
            AND wthr_date >= '0001'
            AND try_cast(wthr_date AS DATE) IS NOT NULL,
        false
    ) AS real_date,
    count(*) AS row_count,
    count(*) FILTER (placed IS NOT TRUE) AS bad_position,
    count(DISTINCT (lng, lat)) FILTER (placed) AS points,
    row_count - bad_position - points AS surplus_rows,
    count(*) FILTER (isfinite(avg_tmpr_c) IS NOT TRUE) AS no_celsius,
    count(*) FILTER (
        isfinite(avg_tmpr_c) AND isfinite(avg_tmpr_f)
        AND abs(avg_tmpr_f - (avg_tmpr_c * 1.8 + 32)) > 0.25
    ) AS unit_mismatch
FROM (SELECT *, lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180 AS placed FROM weather)
GROUP BY wthr_date
