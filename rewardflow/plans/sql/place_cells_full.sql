-- Repaired places with their precision-4 geohash (bits interleaved longitude first).
SELECT q.*,
  CASE WHEN q.latitude IS NOT NULL AND q.longitude IS NOT NULL THEN
    substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 15) & 31) + 1 AS INTEGER), 1) ||
    substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 10) & 31) + 1 AS INTEGER), 1) ||
    substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 5) & 31) + 1 AS INTEGER), 1) ||
    substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST((code & 31) + 1 AS INTEGER), 1) END AS geohash
FROM (
  SELECT t.*,
    (((i >> 9) & 1) << 19) | (((j >> 9) & 1) << 18) | (((i >> 8) & 1) << 17) | (((j >> 8) & 1) << 16) |
    (((i >> 7) & 1) << 15) | (((j >> 7) & 1) << 14) | (((i >> 6) & 1) << 13) | (((j >> 6) & 1) << 12) |
    (((i >> 5) & 1) << 11) | (((j >> 5) & 1) << 10) | (((i >> 4) & 1) << 9) | (((j >> 4) & 1) << 8) |
    (((i >> 3) & 1) << 7) | (((j >> 3) & 1) << 6) | (((i >> 2) & 1) << 5) | (((j >> 2) & 1) << 4) |
    (((i >> 1) & 1) << 3) | (((j >> 1) & 1) << 2) | ((i & 1) << 1) | (j & 1) AS code
  FROM (
    SELECT r.*,
      CAST(least(floor((r.longitude + 180.0) / 360.0 * 1024), 1023) AS BIGINT) AS i,
      CAST(least(floor((r.latitude + 90.0) / 180.0 * 1024), 1023) AS BIGINT) AS j
    FROM repair_place_coordinates r
  ) t
) q
