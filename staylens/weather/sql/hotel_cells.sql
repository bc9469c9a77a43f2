-- The hotels that have a usable position, with their cell.
-- uses: position_cells
SELECT id AS hotel_id, country, geoHash
FROM hotels JOIN position_cells ON lat = latitude AND lng = longitude
