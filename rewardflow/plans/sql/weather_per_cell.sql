SELECT geohash, lng, lat, avg_tmpr_f, avg_tmpr_c, wthr_date FROM (
  SELECT w.*, row_number() OVER (PARTITION BY geohash
    ORDER BY wthr_date DESC, lat ASC NULLS LAST, lng ASC NULLS LAST, avg_tmpr_f ASC NULLS LAST, avg_tmpr_c ASC NULLS LAST) AS rn
  FROM weather_cells_full w
) x WHERE rn = 1
