SELECT (SELECT count(*) FROM places) AS input_rows,
  count(*) AS output_rows,
  count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS null_coordinate_rows,
  count(*) FILTER (WHERE geohash IS NULL) AS null_cell_rows,
  count(*) FILTER (WHERE wthr_date IS NULL) AS no_weather_rows,
  count(*) FILTER (WHERE geohash IS NOT NULL AND length(geohash) <> 4) AS bad_cell_rows
FROM enrich_places_with_weather
