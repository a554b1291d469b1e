"""Temperature forecasts per device, each made from what was known some time before."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.operators.ordered import null_safe_join, with_running_by_time
from driftwatch.session import MICROS_PER_HOUR, MICROS_PER_SECOND, cut_lineage, deal_out, epoch_us

DEVICE = ["device_type", "device_id"]
PLACE = ["partition", "offset"]
MINUTE_US = 60 * MICROS_PER_SECOND
# Minutes over which past temperatures are averaged, to tell noise from drift.
SPANS = [2, 5, 10]
FEATURES = ["last_temp", *[f"mean_{n}" for n in SPANS]]
# Jumps beyond this are a device's restart, not weather, and teach the model nothing.
LARGEST_CHANGE = 20


def with_last_before(readings: DataFrame, horizon_us: int) -> DataFrame:
    """Add ``last_temp``: the temperature of the device's last reading at least ``horizon_us`` before the row, or null.

    Readings and the moments asked about form one sequence per device, over which the latest reading so far is a running maximum.
    It is summed up by hour, as a device has few readings a minute.
    """
    at = epoch_us("ts")
    reading = F.struct("ts", *PLACE, "temp")
    # A row of the sequence carries its reading once, either as one that is known or as one that asks.
    known = readings.select(*DEVICE, F.col("ts").alias("_at"), F.lit(0).alias("_asks"), reading.alias("_known"))
    asked = readings.select(*DEVICE, F.timestamp_micros(at - horizon_us).alias("_at"), F.lit(1).alias("_asks"), F.struct(*PLACE, "temp").alias("_row"))
    both = known.unionByName(asked, allowMissingColumns=True)
    found = with_running_by_time(both, DEVICE, ["_at", "_asks"], "_known", "_last", how="max", width_us=MICROS_PER_HOUR)
    asked_at = F.timestamp_micros(epoch_us("_at") + horizon_us)
    return found.where("_asks = 1").select(*DEVICE, asked_at.alias("ts"), "_row.*", F.col("_last.temp").alias("last_temp"))


def with_recent_means(rows: DataFrame, readings: DataFrame, horizon_us: int) -> DataFrame:
    """Add the mean temperature over the last whole minutes that ended ``horizon_us`` before the row, for every span.

    Readings are first summed up by device and minute, and each minute counts towards those that follow it. A span without
    readings takes ``last_temp``. Minutes of the same hour lie in one partition, so most of them are added up before they are shuffled.
    """
    minute = F.floor(epoch_us("ts") / MINUTE_US)
    temps = readings.select(*DEVICE, minute.alias("_m"), F.floor(minute / 60).alias("_hour"), "temp")
    by_hour = deal_out(temps, readings.count(), *DEVICE, "_hour")
    sums = by_hour.groupBy(*DEVICE, "_hour", "_m").agg(F.sum("temp").alias("_s"), F.count("temp").alias("_n"))
    later = sums.select(*DEVICE, "_m", "_s", "_n", F.explode(F.sequence(F.lit(1), F.lit(max(SPANS)))).alias("_ago"))
    within = lambda c, n: F.sum(F.when(F.col("_ago") <= n, F.col(c)))
    means = later.groupBy(*DEVICE, (F.col("_m") + F.col("_ago")).alias("_minute")).agg(*[(within("_s", n) / within("_n", n)).alias(f"mean_{n}") for n in SPANS])
    asked = rows.withColumn("_minute", F.floor((epoch_us("ts") - horizon_us) / MINUTE_US))
    joined = null_safe_join(asked, means, [*DEVICE, "_minute"], "left").drop("_minute")
    return joined.select(*rows.columns, *[F.coalesce(f"mean_{n}", "last_temp").alias(f"mean_{n}") for n in SPANS])


def temperature_forecast(readings: DataFrame, start: dt.datetime, horizon_ms: int = 600_000) -> DataFrame:
    """Forecast each reading at or after ``start`` from readings at least ``horizon_ms`` older than it.

    A linear model of the last known temperature and recent means is fitted on readings that were known ``horizon_ms``
    before ``start``, so no forecast rests on anything outside its own past. ``forecast`` is null where the device has no
    reading in that past. Where there is nothing to learn from, it is the last temperature.
    """
    horizon_us = horizon_ms * 1000
    staged = cut_lineage(readings.select(*DEVICE, "ts", *PLACE, "temp"))
    rows = cut_lineage(with_recent_means(with_last_before(staged, horizon_us), staged, horizon_us))
    first_us = epoch_us(F.lit(start))
    known = rows.where((epoch_us("ts") <= first_us - horizon_us) & (F.abs(F.col("temp") - F.col("last_temp")) <= LARGEST_CHANGE))
    forecast = F.col("last_temp").cast("double")
    if not known.isEmpty():
        examples = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(known)
        model = LinearRegression(featuresCol="features", labelCol="temp", solver="normal").fit(examples)
        forecast = sum((F.col(name) * float(weight) for name, weight in zip(FEATURES, model.coefficients)), F.lit(float(model.intercept)))
    return rows.where(epoch_us("ts") >= first_us).select(*PLACE, "ts", *DEVICE, "temp", "last_temp", F.when(F.col("last_temp").isNotNull(), forecast).alias("forecast"))


def forecast_error(forecasts: DataFrame) -> DataFrame:
    """Mean error of the forecasts and of taking the last temperature instead, differences above 20 counting as 20."""
    error = lambda c: F.avg(F.least(F.abs(F.col(c) - F.col("temp")), F.lit(LARGEST_CHANGE)))
    return forecasts.where("forecast is not null").agg(F.count("*").alias("n"), error("forecast").alias("forecast"), error("last_temp").alias("last_temp"))
