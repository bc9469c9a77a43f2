-- The weather files without Fahrenheit; an empty date reads back as null.
SELECT lng, lat, avg_tmpr_c, nullif(wthr_date, '') AS wthr_date FROM weather
