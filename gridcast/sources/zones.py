"""The zone collection: stored rows or a GeoJSON FeatureCollection file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GEOMETRY_DDL = "struct<type:string,coordinates:array<array<array<double>>>>"

ZONE_COLUMNS = ("feature_index", "zone_key", "zone_name", "population", "commercial_area_pct", "industrial_area_pct", "geometry")


def with_zone_key(zones: DataFrame) -> DataFrame:
    """``zone_key`` is the zone id, or ``zone_<feature_index>`` when the id is missing."""
    key = F.coalesce(F.col("zone_id"), F.concat(F.lit("zone_"), F.col("feature_index").cast("string")))
    return zones.withColumn("zone_key", key).select(*ZONE_COLUMNS)


def read_geojson_zones(spark: SparkSession, path: str) -> DataFrame:
    """Zones from a GeoJSON FeatureCollection: one row per feature with its position."""
    schema = (
        "features array<struct<id:string,properties:struct<name:string,zone_name:string,population:bigint,"
        f"commercial_area_pct:double,industrial_area_pct:double>,geometry:{GEOMETRY_DDL}>>"
    )
    doc = spark.read.schema(schema).option("multiLine", "true").json(path)
    feats = doc.select(F.posexplode("features").alias("feature_index", "f"))
    return feats.select(
        F.col("feature_index").cast("int").alias("feature_index"),
        F.col("f.id").alias("zone_id"),
        F.coalesce(F.col("f.properties.zone_name"), F.col("f.properties.name")).alias("zone_name"),
        F.col("f.properties.population").alias("population"),
        F.col("f.properties.commercial_area_pct").alias("commercial_area_pct"),
        F.col("f.properties.industrial_area_pct").alias("industrial_area_pct"),
        F.col("f.geometry").alias("geometry"),
    )
