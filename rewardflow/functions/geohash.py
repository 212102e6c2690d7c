"""Geohash cells as pure column arithmetic, so cell assignment stays in whole-stage codegen.

A precision-p cell has 5*p bits: longitude and latitude are each scaled to an integer grid,
their bits are interleaved starting with longitude, and every 5 bits pick one character of the
standard geohash base-32 alphabet. Cells are half-open; the top edge is clamped into the last cell.
A NULL coordinate gives a NULL cell.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The standard geohash base-32 alphabet, in digit order (no a, i, l, o).
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def geohash(lat: Column, lng: Column, precision: int = 4) -> Column:
    bits = 5 * precision
    lng_bits = (bits + 1) // 2
    lat_bits = bits // 2
    lng_cells = 1 << lng_bits
    lat_cells = 1 << lat_bits
    i = F.least(F.floor((lng + F.lit(180.0)) / F.lit(360.0) * F.lit(lng_cells)), F.lit(lng_cells - 1)).cast("long")
    j = F.least(F.floor((lat + F.lit(90.0)) / F.lit(180.0) * F.lit(lat_cells)), F.lit(lat_cells - 1)).cast("long")
    # Interleave from the most significant bit, longitude first.
    code = F.lit(0).cast("long")
    pos = bits - 1
    for k in range(max(lng_bits, lat_bits) - 1, -1, -1):
        if k < lng_bits and pos >= 0:
            code = code + F.shiftleft(F.shiftright(i, k).bitwiseAND(F.lit(1)), pos)
            pos -= 1
        if k < lat_bits and pos >= 0:
            code = code + F.shiftleft(F.shiftright(j, k).bitwiseAND(F.lit(1)), pos)
            pos -= 1
    chars = [
        F.substr(F.lit(GEOHASH_ALPHABET), (F.shiftright(code, 5 * (precision - 1 - c)).bitwiseAND(F.lit(31)) + 1).cast("int"), F.lit(1))
        for c in range(precision)
    ]
    return F.when(lat.isNotNull() & lng.isNotNull(), F.concat(*chars))
