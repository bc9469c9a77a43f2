-- Runs of consecutive warm days, each named by its first day.
-- uses: cell_days
WITH warm AS (
    SELECT *, lag(on_day) OVER (PARTITION BY geoHash ORDER BY on_day) AS warm_before
    FROM cell_days
    WHERE mean_c > 1e-9
), spells AS (
    SELECT
        *,
        max(on_day) FILTER (warm_before IS DISTINCT FROM on_day - 1)
            OVER (PARTITION BY geoHash ORDER BY on_day) AS first_day
    FROM warm
)
SELECT
    geoHash, first_day, max(on_day) AS last_day, count(*)::INT AS spell_days, max(mean_c) AS peak_c
FROM spells
GROUP BY geoHash, first_day
