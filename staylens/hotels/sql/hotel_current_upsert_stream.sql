-- Each hotel's last event, unless it is a withdrawal.
-- uses: hotel_events
SELECT id, name, country, city, address, geoHash, sent_at AS updated_at
FROM hotel_events
WHERE next_at IS NULL AND status = 'ok'
