SELECT p.id, p.franchise_id, p.franchise_name, p.restaurant_franchise_id, p.country, p.city, p.latitude, p.longitude,
  p.geohash, w.lng, w.lat, w.avg_tmpr_f, w.avg_tmpr_c, w.wthr_date
FROM place_cells_full p LEFT JOIN weather_per_cell w ON w.geohash = p.geohash
