"""Geo enrichment jobs against their SQL statements, plus worked geohash cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from rewardflow.functions.geohash import geohash
from rewardflow.plans import geo

CASES = {
    "resolve_city_coordinates": geo.resolve_city_coordinates,
    "repair_place_coordinates": geo.repair_place_coordinates,
    "place_geohash_cells": geo.place_geohash_cells,
    "weather_per_cell": geo.weather_cells,
    "enrich_places_with_weather": geo.enrich_places_with_weather,
    "fill_default_coordinates": geo.fill_default_place_coordinates,
    "enrichment_quality_counts": geo.enrichment_quality,
}


def test_known_cells(spark):
    rows = [(57.64911, 10.40744, "u4pr"), (42.6, -5.6, "ezs4"), (40.7128, -74.0060, "dr5r"), (40.7306, -73.9352, "dr5r"),
            (0.0, 0.0, "s000"), (90.0, 180.0, "zzzz"), (-90.0, -180.0, "0000"), (None, 10.0, None), (10.0, None, None)]
    df = spark.createDataFrame(rows, "lat double, lng double, want string")
    got = df.select(geohash(F.col("lat"), F.col("lng")).alias("got"), "want").collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_enrichment_keeps_row_count_and_reads_back_cells_as_text(spark, odd, tmp_path):
    out = str(tmp_path / "enriched")
    df = geo.enrich_places_with_weather(spark, odd, output_path=out)
    assert df.count() == spark.read.parquet(f"{odd}/places.parquet").count()
    assert dict(df.dtypes)["geohash"] == "string"


def test_fill_defaults_leaves_no_null(spark):
    # Made-up places for the test: one with both coordinates missing, one complete.
    df = spark.createDataFrame([(1, None, None), (2, 40.7128, -74.006)], "id long, lat double, lng double")
    out = geo.fill_default_coordinates(df).collect()
    assert all(r.lat is not None and r.lng is not None for r in out)
    assert out[0].lat == geo.DEFAULT_LAT and out[1].lng == -74.006
