"""How many devices are in a state at the same time, at every change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwatch.operators.ordered import BUCKET_US, with_running_by_time
from driftwatch.session import cut_lineage, epoch_us

DEVICE = ["device_type", "device_id"]


def state_timeline(readings: DataFrame, condition: Column, width_us: int = BUCKET_US) -> DataFrame:
    """Per time of a change: devices that ``entered`` the state, that ``left`` it, and that are ``inside`` from then on.

    A device is in the state from a reading that meets ``condition`` until its next one that does not; before its first reading
    it is not. Of a device's readings with one event time, that with the smallest partition, then offset, counts.
    """
    place = F.struct("partition", "offset")
    held = F.coalesce(condition, F.lit(False)).cast("int")
    single = cut_lineage(readings.select(*DEVICE, "ts", "partition", "offset", held.alias("_in")).groupBy(*DEVICE, "ts").agg(F.min_by("_in", place).alias("_in")))
    # The state rides in the last bit of the time, so the largest value before a reading is the state that it finds.
    timed = epoch_us("ts") * 2 + F.col("_in")
    found = with_running_by_time(single, DEVICE, ["ts"], timed, "_found", how="max", inclusive=False, width_us=width_us)
    step = F.col("_in") - F.coalesce(F.pmod("_found", F.lit(2)), F.lit(0))
    changes = found.select("ts", step.alias("step")).where("step <> 0").groupBy("ts").agg(
        F.count_if(F.col("step") > 0).alias("entered"), F.count_if(F.col("step") < 0).alias("left"))
    return with_running_by_time(cut_lineage(changes), [], ["ts"], F.col("entered") - F.col("left"), "inside", how="sum", width_us=width_us)
