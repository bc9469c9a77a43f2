-- Each cell's daily mean beside the mean of that day and the six before it.
-- uses: cell_days
SELECT
    geoHash,
    on_day AS weather_date,
    mean_c,
    (count(*) OVER last_week)::INT AS window_days,
    avg(mean_c) OVER last_week AS rolling_c,
    mean_c - rolling_c AS departure_c
FROM cell_days
WINDOW last_week AS (
    PARTITION BY geoHash ORDER BY on_day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW
)
