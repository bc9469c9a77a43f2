-- The reissued days, and all days that were not reissued.
SELECT lng, lat, avg_tmpr_c, nullif(wthr_date, '') AS wthr_date FROM weather_reissues
UNION ALL
SELECT lng, lat, avg_tmpr_c, nullif(wthr_date, '')
FROM weather
WHERE coalesce(wthr_date, '') NOT IN (SELECT coalesce(wthr_date, '') FROM weather_reissues)
