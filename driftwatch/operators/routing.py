"""Stateless filters and routing of readings.

Routing is expressed as columns, not as separate physical streams: a split
adds a ``routes`` array, a side output adds a ``tag`` column, and reading a
route or a side output is a filter. One scan therefore feeds every branch,
and predicates on plain columns reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.session import deal_out

READING_VIEW = ["partition", "offset", "ts", "device_type", "device_id", "temp"]

COLD_BELOW = 21


def is_cold(below: int = COLD_BELOW) -> Column:
    """Cold-reading predicate: temp strictly below ``below``."""
    return F.col("temp") < F.lit(below)


def cold_readings(readings: DataFrame, below: int = COLD_BELOW) -> DataFrame:
    return readings.where(is_cold(below)).select(*READING_VIEW)


def extract_equal(readings: DataFrame, field: str = "temp", value: int = 11) -> DataFrame:
    """Keep readings whose ``field`` equals ``value`` and emit only that field, as text."""
    return readings.where(F.col(field) == F.lit(value)).select(F.col(field).cast("string").alias(field))


def of_type(readings: DataFrame, device_type: str = "A") -> DataFrame:
    """Readings whose device type equals ``device_type`` exactly (case and spaces matter)."""
    return readings.where(F.col("device_type") == F.lit(device_type))


def type_readings(readings: DataFrame, device_type: str = "A") -> DataFrame:
    return of_type(readings, device_type).select(*READING_VIEW)


def split_routes(readings: DataFrame, route_of: Column | None = None) -> DataFrame:
    """Label each reading with its list of route names (by default, its device ID)."""
    routes = route_of if route_of is not None else F.array(F.col("device_id"))
    return readings.withColumn("routes", routes)


def select_route(routed: DataFrame, route: str = "1") -> DataFrame:
    """Keep the readings whose route list holds ``route`` exactly."""
    return routed.where(F.array_contains("routes", F.lit(route)))


def tag_side_output(readings: DataFrame, tags: dict[str, Column]) -> DataFrame:
    """Tag readings for named side outputs; the first matching tag wins, untagged rows are null."""
    tag = F.lit(None).cast("string")
    for name, predicate in reversed(list(tags.items())):
        tag = F.when(predicate, F.lit(name)).otherwise(tag)
    return readings.withColumn("tag", tag)


def side_output(tagged: DataFrame, name: str) -> DataFrame:
    """Rows of one side output."""
    return tagged.where(F.col("tag") == F.lit(name))


def main_output(tagged: DataFrame) -> DataFrame:
    """Rows forwarded untagged. A job that only emits to side outputs leaves this empty."""
    return tagged.where(F.lit(False))


def device_side_output(device_id: str = "1", tag: str = "device01-output") -> dict[str, Column]:
    return {tag: F.col("device_id") == F.lit(device_id)}


# Route values that are used as folder names unchanged; any other value is
# stored under "~" plus the hex of its UTF-8 bytes, so every text (including
# control characters, slashes and NUL) has a distinct, valid folder.
PLAIN_ROUTE = r"\A[A-Za-z0-9._-]{1,128}\z"


def route_folder(route: Column) -> Column:
    """Folder name of a route value."""
    return F.when(route.rlike(PLAIN_ROUTE), route).otherwise(
        F.concat(F.lit("~"), F.hex(F.encode(route, "UTF-8")))
    )


def write_by_route(
    readings: DataFrame, folder: str, route_col: Column | None = None, spread: int = 8, rows: int | None = None
) -> None:
    """Store readings split by route in one pass: one sub-folder per route value.

    The exact route text is stored in the files; the folder name comes from
    :func:`route_folder`. Rows are clustered by (route, salt) before writing:
    each route is written by at most ``spread`` tasks, so a busy route does
    not fall on one task and a quiet one does not scatter into many files.
    ``rows``, about how many readings there are, keeps the tasks small.
    """
    route = route_col if route_col is not None else F.col("device_id")
    salt = F.pmod(F.xxhash64("partition", "offset"), F.lit(spread))
    staged = readings.withColumn("route", route).withColumn("route_dir", route_folder(F.col("route")))
    deal_out(staged, rows, "route_dir", salt).write.mode("overwrite").partitionBy("route_dir").parquet(folder)


def read_routes(spark: SparkSession, folder: str, schema: str, route: str | None = None) -> DataFrame:
    """Read route-partitioned readings back with the route as stored text ('01' stays '01').

    Selecting one route prunes the scan to that route's folder.
    """
    df = spark.read.schema(f"{schema}, route STRING, route_dir STRING").parquet(folder)
    if route is not None:
        df = df.where(F.col("route_dir") == route_folder(F.lit(route)))
    return df.drop("route_dir")
