-- Values spread step by step. Each step carries all values of the dates that are still filling.
-- uses: hotel_cells, cell_days, position_cells
WITH RECURSIVE used AS (
    SELECT DISTINCT geoHash, grid_row, grid_column
    FROM position_cells
    WHERE geoHash IN (SELECT geoHash FROM hotel_cells UNION SELECT geoHash FROM cell_days)
), touching AS (
    SELECT a.geoHash AS giver, b.geoHash AS taker
    FROM used AS a JOIN used AS b ON b.grid_row BETWEEN a.grid_row - 1 AND a.grid_row + 1
    WHERE abs(a.grid_column - b.grid_column) IN (0, 1, 1023)
), steps (step, geoHash, on_day, mean_c, filled_in) AS (
    SELECT 0, geoHash, on_day, mean_c, 0 FROM cell_days
    UNION ALL
    SELECT
        step + 1,
        taker,
        on_day,
        coalesce(max(mean_c) FILTER (giver = taker), avg(mean_c)),
        coalesce(max(filled_in) FILTER (giver = taker), step + 1)
    FROM (SELECT * FROM steps QUALIFY max(filled_in) OVER (PARTITION BY on_day) = step)
    JOIN touching ON giver = geoHash
    GROUP BY step, taker, on_day
)
SELECT geoHash, on_day AS weather_date, mean_c, filled_in AS fill_round
FROM steps
WHERE filled_in = step AND geoHash IN (SELECT geoHash FROM hotel_cells)
