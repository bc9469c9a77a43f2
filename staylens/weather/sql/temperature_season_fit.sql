-- Least squares on a yearly cosine and sine, by taking the cosine out of the other two series.
-- uses: cell_days
WITH series AS (
    SELECT
        geoHash,
        mean_c AS y,
        cos(2 * pi() / 365.25 * (on_day - DATE '1970-01-01')) AS c,
        sin(2 * pi() / 365.25 * (on_day - DATE '1970-01-01')) AS s
    FROM cell_days
    QUALIFY count(*) OVER (PARTITION BY geoHash) >= 90
), separated AS (
    SELECT *, s - c * regr_slope(s, c) OVER (PARTITION BY geoHash) AS s_alone FROM series
), with_sine AS (
    SELECT *, regr_slope(y, s_alone) OVER (PARTITION BY geoHash) AS sine FROM separated
), fitted AS (
    SELECT
        *,
        regr_slope(y - sine * s, c) OVER (PARTITION BY geoHash) AS cosine,
        regr_intercept(y - sine * s, c) OVER (PARTITION BY geoHash) AS base
    FROM with_sine
)
SELECT
    geoHash,
    count(*) AS weather_days,
    any_value(base) AS level_c,
    any_value(cosine) AS cos_c,
    any_value(sine) AS sin_c,
    sqrt(avg((y - base - cosine * c - sine * s) ** 2)) AS rmse_c
FROM fitted
GROUP BY geoHash
