"""Weather: the daily files, the station feed, and temperature series per geohash cell."""
