-- The rows and nulls of every column of the four warehouse tables.
-- uses: load_hotels_csv, load_weather_by_date
WITH filled AS (
    SELECT 'hotel' AS table_name, count(*) AS row_count, count(COLUMNS(* EXCLUDE (line_id)))
    FROM load_hotels_csv
    UNION ALL BY NAME
    SELECT 'booking' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM bookings
    UNION ALL BY NAME
    SELECT 'weather' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM weather
    UNION ALL BY NAME
    SELECT 'weather_opt' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM load_weather_by_date
)
SELECT table_name, column_name, row_count, row_count - filled_count AS null_count
FROM filled
UNPIVOT (filled_count FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
