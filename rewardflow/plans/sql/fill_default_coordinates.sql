SELECT id, franchise_id, franchise_name, restaurant_franchise_id, country, city,
  COALESCE(lat, 40.7306) AS lat, COALESCE(lng, -73.9352) AS lng
FROM places
