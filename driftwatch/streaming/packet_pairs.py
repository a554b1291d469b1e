"""Alerts on packets as they land, revised when a packet turns up that belongs before others."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwatch.operators import patterns
from driftwatch.session import cut_lineage
from driftwatch.streaming.tables import read_parts, write_part

ORDER = ["modificationTime", "path"]
_PACKETS = "modificationTime TIMESTAMP, path STRING"
_REVISIONS = "after STRUCT<modificationTime: TIMESTAMP, path: STRING>, revised BOOLEAN"
_ALERTS = "first_path STRING, last_path STRING, first_time TIMESTAMP, last_time TIMESTAMP"


@dataclass(frozen=True)
class PacketAlerts:
    """Matches of a repetition rule over landed packets, right after every micro-batch, whatever order packets arrive in.

    Matches are found from left to right, so a new packet changes none that ended before it. Each micro-batch goes back to the end of
    the last such match and finds all later ones anew; its *revision*, that point, voids what
    earlier micro-batches found after it. Packets that land in order only ever revise the last few.
    """

    folder: str
    rule: patterns.Rule

    def __call__(self, qualifying: DataFrame, batch_id: int) -> None:
        """Take in the qualifying packets of a micro-batch; to be given to ``foreachBatch``."""
        spark = qualifying.sparkSession
        write_part(qualifying.select(*ORDER), self.folder, "packets", batch_id)
        packets = read_parts(spark, self.folder, "packets", _PACKETS).where(F.col("batch_id") <= batch_id)
        first = packets.where(F.col("batch_id") == batch_id).agg(F.min(F.struct(*ORDER)).alias("at"))
        ended = self._valid(spark, batch_id).select(self._end().alias("end")).join(first, F.col("end") < F.col("at")).agg(F.max("end").alias("after"))
        # Without new packets nothing is revised.
        revision = cut_lineage(ended.crossJoin(first).select("after", F.col("at").isNotNull().alias("revised")))
        later = packets.join(F.broadcast(revision), F.col("revised") & (F.col("after").isNull() | (F.struct(*ORDER) > F.col("after"))))
        matches = patterns.detect(later.select(*ORDER), F.lit(True), self.rule, order=ORDER, carry=ORDER)
        write_part(alert_rows(matches), self.folder, "alerts", batch_id)
        write_part(revision, self.folder, "revisions", batch_id)

    @staticmethod
    def _end() -> Column:
        return F.struct(F.col("last_time").alias("modificationTime"), F.col("last_path").alias("path"))

    def _valid(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Alerts that no later micro-batch (before number ``before``) has revised."""
        found = read_parts(spark, self.folder, "alerts", _ALERTS)
        revisions = read_parts(spark, self.folder, "revisions", _REVISIONS)
        if before is not None:
            found, revisions = found.where(F.col("batch_id") < before), revisions.where(F.col("batch_id") < before)
        # One row per micro-batch: the earliest point that those after it went back to.
        later = Window.orderBy(F.desc("batch_id")).rowsBetween(Window.unboundedPreceding, -1)
        bounds = revisions.select("batch_id", F.min(F.when(F.col("revised"), F.col("after"))).over(later).alias("until"),
                                  F.coalesce(F.max(F.col("revised") & F.col("after").isNull()).over(later), F.lit(False)).alias("void"))
        kept = found.join(bounds, "batch_id").where(~F.col("void") & (F.col("until").isNull() | (self._end() <= F.col("until"))))
        return kept.drop("batch_id", "until", "void")

    def alerts(self, spark: SparkSession) -> DataFrame:
        """The alerts over all packets so far."""
        return self._valid(spark)


def alert_rows(matches: DataFrame) -> DataFrame:
    """First and last packet of each match."""
    first, last = F.col("events")[0], F.element_at("events", -1)
    return matches.select(first["path"].alias("first_path"), last["path"].alias("last_path"),
                          first["modificationTime"].alias("first_time"), last["modificationTime"].alias("last_time"))
