"""Geo enrichment: repair place coordinates, assign geohash cells, attach one weather reading per cell.

Cities are resolved once per distinct city against the geocoder table (no per-row calls), cells
are pure column arithmetic, and the weather side is reduced to one row per cell with a partial
aggregate, which bounds it by the number of cells (2^20 at precision 4) and lets it be broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rewardflow.functions.geohash import geohash
from rewardflow.operators.relational import first_per_key
from rewardflow.plans.dictionaries import Dictionaries
from rewardflow.schemas import PLACES
from rewardflow.session import scratch_path
from rewardflow.sources.files import read_csv, read_partitioned, write_partitioned
from rewardflow.sources.tables import Tables

PRECISION = 4
# Coordinates used by the simple repair when a place has none.
DEFAULT_LAT = 40.7306
DEFAULT_LNG = -73.9352

WEATHER_COLUMNS = ["lng", "lat", "avg_tmpr_f", "avg_tmpr_c", "wthr_date"]


def resolve_cities(places: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Each distinct non-NULL city once, with the first hit (smallest rank) of an exact name match."""
    cities = places.where(F.col("city").isNotNull()).select("city").distinct()
    hits = first_per_key(
        gazetteer.select(F.col("city").alias("_g_city"), "lat", "lng", "rank", "sub_code"),
        ["_g_city"],
        [F.col("rank"), F.col("sub_code"), F.col("lat"), F.col("lng")],
    )
    return cities.join(hits, F.col("city") == F.col("_g_city"), "left").select("city", "lat", "lng")


def repair_coordinates(places: DataFrame, resolved: DataFrame) -> DataFrame:
    """Replace both coordinates of a place missing either one with its city's position; keeps row count."""
    r = resolved.select(F.col("city").alias("_r_city"), F.col("lat").alias("_r_lat"), F.col("lng").alias("_r_lng"))
    missing = F.col("lat").isNull() | F.col("lng").isNull()
    return places.join(r, F.col("city") == F.col("_r_city"), "left").select(
        "id", "franchise_id", "franchise_name", "restaurant_franchise_id", "country", "city",
        F.when(missing, F.col("_r_lat")).otherwise(F.col("lat")).alias("latitude"),
        F.when(missing, F.col("_r_lng")).otherwise(F.col("lng")).alias("longitude"),
    )


def with_cell(df: DataFrame, lat: str, lng: str, precision: int = PRECISION) -> DataFrame:
    return df.withColumn("geohash", geohash(F.col(lat), F.col(lng), precision))


def weather_per_cell(weather: DataFrame, precision: int = PRECISION) -> DataFrame:
    """One reading per cell: newest date, then smallest lat, lng, avg_tmpr_f, avg_tmpr_c (NULLs last).

    Written as a ``max`` over a struct whose leading fields encode that order, so Spark combines
    map-side and a hot cell never reaches the shuffle as more than one row per task.
    """
    cells = with_cell(weather.where(F.col("lat").isNotNull() & F.col("lng").isNotNull()), "lat", "lng", precision)
    best = F.max(
        F.struct(
            F.col("wthr_date").alias("k1"),
            (-F.col("lat")).alias("k2"),
            (-F.col("lng")).alias("k3"),
            (-F.col("avg_tmpr_f")).alias("k4"),
            (-F.col("avg_tmpr_c")).alias("k5"),
            *[F.col(c) for c in WEATHER_COLUMNS],
        )
    ).alias("best")
    return cells.groupBy("geohash").agg(best).select("geohash", *[F.col(f"best.{c}").alias(c) for c in WEATHER_COLUMNS])


def enrich(places: DataFrame, gazetteer: DataFrame, weather: DataFrame) -> DataFrame:
    """Repaired places with their cell and the cell's reading; all weather NULL without a match."""
    repaired = repair_coordinates(places, resolve_cities(places, gazetteer))
    cells = with_cell(repaired, "latitude", "longitude")
    # One row per cell, and a precision-4 cell id has 20 bits: the side is at most 2^20 rows of
    # six narrow columns whatever the weather volume, so it is broadcast without a counting pass.
    per_cell = F.broadcast(weather_per_cell(weather).withColumnRenamed("geohash", "_w_cell"))
    return cells.join(per_cell, F.col("geohash") == F.col("_w_cell"), "left").drop("_w_cell")


ENRICHED_SCHEMA = T.StructType(
    [f for f in PLACES.fields if f.name not in ("lat", "lng")]
    + [
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("geohash", T.StringType()),
        T.StructField("lng", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("avg_tmpr_f", T.DoubleType()),
        T.StructField("avg_tmpr_c", T.DoubleType()),
        T.StructField("wthr_date", T.StringType()),
        T.StructField("cell_prefix", T.StringType()),
    ]
)
ENRICHED_COLUMNS = [f.name for f in ENRICHED_SCHEMA.fields if f.name != "cell_prefix"]


def write_enriched(enriched: DataFrame, path: str, prefix_len: int = 2) -> None:
    """Replace the output at ``path``, partitioned by a cell prefix (at most 32^prefix_len folders)."""
    write_partitioned(enriched.withColumn("cell_prefix", F.substring("geohash", 1, prefix_len)), path, ["cell_prefix"], ["geohash", "id"])


def read_enriched(spark: SparkSession, path: str) -> DataFrame:
    return read_partitioned(spark, path, ENRICHED_SCHEMA).select(*ENRICHED_COLUMNS)


def fill_default_coordinates(places: DataFrame) -> DataFrame:
    """Fill each missing coordinate independently with the fixed default."""
    return places.fillna({"lat": DEFAULT_LAT, "lng": DEFAULT_LNG})


def quality_counts(places: DataFrame, enriched: DataFrame) -> DataFrame:
    """Row counts and remaining gaps of the enriched output, in one row (one aggregate over both inputs)."""
    src = F.col("_src")
    both = places.select(F.lit(1).alias("_src")).unionByName(
        enriched.select(F.lit(2).alias("_src"), "latitude", "longitude", "geohash", "wthr_date"), allowMissingColumns=True
    )
    out = src == 2
    return both.agg(
        F.count_if(src == 1).cast("long").alias("input_rows"),
        F.count_if(out).cast("long").alias("output_rows"),
        F.count_if(out & (F.col("latitude").isNull() | F.col("longitude").isNull())).cast("long").alias("null_coordinate_rows"),
        F.count_if(out & F.col("geohash").isNull()).cast("long").alias("null_cell_rows"),
        F.count_if(out & F.col("wthr_date").isNull()).cast("long").alias("no_weather_rows"),
        F.count_if(out & F.col("geohash").isNotNull() & (F.length("geohash") != PRECISION)).cast("long").alias("bad_cell_rows"),
    )


def read_places_csv(spark: SparkSession, path: str) -> DataFrame:
    """Restaurant files delivered as CSV with a header row, typed by the declared places schema."""
    return read_csv(spark, path, PLACES)


# Jobs over a folder of input tables.

def _inputs(spark: SparkSession, tables_dir: str):
    t = Tables(spark, tables_dir)
    return t.places, Dictionaries(t.lookup_dict).cities(), t.weather_readings


def resolve_city_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct place city resolved once against the geocoder table."""
    places, gaz, _ = _inputs(spark, tables_dir)
    return resolve_cities(places, gaz)


def repair_place_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places with both coordinates replaced by the city's position when either is missing."""
    places, gaz, _ = _inputs(spark, tables_dir)
    return repair_coordinates(places, resolve_cities(places, gaz))


def place_geohash_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every repaired place with its precision-4 geohash cell."""
    return with_cell(repair_place_coordinates(spark, tables_dir), "latitude", "longitude").select(
        "id", "latitude", "longitude", "geohash"
    )


def weather_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One weather reading per geohash cell."""
    _, _, weather = _inputs(spark, tables_dir)
    return weather_per_cell(weather)


def enrich_places_with_weather(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """The geo job: enrich, write partitioned by cell prefix (replacing earlier output), read back typed."""
    places, gaz, weather = _inputs(spark, tables_dir)
    path = output_path or scratch_path(spark, "enriched-places")
    write_enriched(enrich(places, gaz, weather), path)
    return read_enriched(spark, path)


def fill_default_place_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places with missing coordinates filled by the fixed defaults."""
    places, _, _ = _inputs(spark, tables_dir)
    return fill_default_coordinates(places)


def enrichment_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and gap counts of the enriched places."""
    places, gaz, weather = _inputs(spark, tables_dir)
    return quality_counts(places, enrich(places, gaz, weather))
