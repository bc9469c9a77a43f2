-- The readings of 1 October 2016 under their published names.
SELECT NULL::VARCHAR AS msg_key, avg_tmpr_c AS temperature, lng, lat, wthr_date AS weather_date
FROM weather
WHERE wthr_date = '2016-10-01'
