SELECT id, latitude, longitude, geohash FROM place_cells_full
