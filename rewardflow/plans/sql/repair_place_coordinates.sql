SELECT p.id, p.franchise_id, p.franchise_name, p.restaurant_franchise_id, p.country, p.city,
  CASE WHEN p.lat IS NULL OR p.lng IS NULL THEN r.lat ELSE p.lat END AS latitude,
  CASE WHEN p.lat IS NULL OR p.lng IS NULL THEN r.lng ELSE p.lng END AS longitude
FROM places p LEFT JOIN resolve_city_coordinates r ON r.city = p.city
