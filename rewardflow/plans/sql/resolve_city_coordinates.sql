SELECT c.city, h.lat, h.lng
FROM (SELECT DISTINCT city FROM places WHERE city IS NOT NULL) c
LEFT JOIN (
  SELECT code, lat, lng,
    row_number() OVER (PARTITION BY code ORDER BY rank NULLS LAST, sub_code NULLS LAST, lat, lng) AS rn
  FROM lookup_dict WHERE dict_name = 'CITY'
) h ON h.code = c.city AND h.rn = 1
