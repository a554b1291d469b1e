"""Line dedup across sites: lines that stand on many sites are boilerplate and go."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.session import cut_lineage


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def widespread_lines(docs: DataFrame, text_col: str, site_col: str, min_sites: int, lg_k: int = 10) -> DataFrame:
    """Hashes of the lines that stand on at least ``min_sites`` distinct sites (column ``line``).

    Lines are first reduced to one row per line and site. A HyperLogLog sketch per line then gives its
    spread; only lines whose estimate lies within four standard errors (one site at least) of the
    threshold are counted exactly.
    """
    lines = docs.select(F.col(site_col).cast("string").alias("site"), F.explode(F.split(text_col, "\n")).alias("text"))
    lines = lines.where((F.trim("text") != "") & F.col("site").isNotNull())
    sites = cut_lineage(lines.select(_line_hash(F.col("text")).alias("line"), "site").distinct())
    spread = sites.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(lg_k))).alias("sites"))
    margin = max(1, math.ceil(4 * 1.04 / 2 ** (lg_k / 2) * min_sites))
    spread = cut_lineage(spread.where(F.col("sites") >= min_sites - margin))
    near = spread.where(F.col("sites") <= min_sites + margin).select("line")
    exact = sites.join(near, "line").groupBy("line").agg(F.count("*").alias("sites"))
    return (spread.where(F.col("sites") > min_sites + margin).select("line")
            .unionByName(exact.where(F.col("sites") >= min_sites).select("line")))


def _copies(found: DataFrame, copy_share: float) -> DataFrame:
    """Keys of the texts in ``found`` that other documents hold too, whole or with small edits.

    Equal texts count, and so do texts that consist of widespread lines by ``copy_share`` at least,
    have one of four minimum hashes of these lines in common, and are nearly equally long (always
    found within 5 % of each other, never beyond 11 %). Texts with more of their own are not compared:
    a page's frame and its length say nothing about the rest.
    """
    step = math.log(1.11)
    grids = [F.floor(F.log(F.col("size")) / step + shift) for shift in (0.0, 0.5)]
    least = [F.array_min(F.transform("lines", lambda x, k=k: F.xxhash64(x, F.lit(k)))) for k in range(4)]
    marks = F.array(*[F.xxhash64(F.lit(4 * g + k), grid, low) for g, grid in enumerate(grids) for k, low in enumerate(least)])
    alike = found.where(F.col("own") <= (1 - copy_share) * F.col("size")).select("key", F.explode(marks).alias("mark"))
    shared = alike.groupBy("mark").agg(F.count("*").alias("n")).where("n > 1").select("mark")
    return found.where("copies > 1").select("key").unionByName(alike.join(shared, "mark", "left_semi").select("key")).distinct()


def drop_widespread_lines(docs: DataFrame, text_col: str = "text", site_col: str = "source", *, min_sites: int = 8,
                          max_share: float = 0.5, copy_share: float = 0.9) -> DataFrame:
    """Remove from each document the lines that stand on at least ``min_sites`` sites.

    Lines are compared without surrounding spaces; blank lines stay. Where such lines make up more than
    ``max_share`` of a text, it may be a copy of a document that many sites hold, which would vanish
    from all of them. Such a document stays whole, for document dedup to judge, if another one has the
    same text or nearly so (both consist of such lines by ``copy_share``). A page of nothing but widespread lines loses them all.

    Returns one row per input row: ``doc`` (the input row), ``clean_text``, ``n_lines``, ``n_removed``.
    A null text gives a null ``clean_text`` and no lines. Rows without a site add nothing to a
    line's spread, but lose widespread lines like others.
    """
    spread = widespread_lines(docs, text_col, site_col, min_sites)
    text = F.col(text_col)
    # Equal texts lose equal lines, so the text's hash, spread evenly but for copies, finds a row's lines.
    key = F.xxhash64(text)
    found = docs.select(key.alias("key"), F.length(text).alias("size"), F.posexplode(F.split(text, "\n")).alias("at", "line"))
    found = found.select("key", "size", "at", _line_hash(F.col("line")).alias("line"), F.length("line").alias("chars"))
    found = found.join(spread, "line").groupBy("key", "size").agg(
        F.collect_set(F.struct("at", "line", "chars")).alias("places"), F.count("*").alias("n"))
    gone = F.aggregate("places", F.lit(0), lambda n, p: n + p["chars"] + 1)
    found = cut_lineage(found.select("key", "size", F.array_distinct("places.line").alias("lines"), (F.col("n") / F.size("places")).alias("copies"),
                                     F.greatest(F.col("size") - gone, F.lit(0)).alias("own")))
    copies = _copies(found.where(F.col("own") < (1 - max_share) * F.col("size")), copy_share)
    found = found.join(copies.withColumn("copy", F.lit(True)), "key", "left").select("key", F.col("lines").alias("found"), "copy")
    rows = docs.select(F.struct("*").alias("doc"), key.alias("key"), text.alias("text")).join(found, "key", "left")
    lines = F.split("text", "\n")
    stays = lambda x: ~F.array_contains("found", _line_hash(x)) | (F.trim(x) == "")
    left = F.when(F.col("found").isNotNull(), F.filter(lines, stays))
    rows = rows.select("doc", "text", "copy", F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"), left.alias("left"))
    cleaned = F.array_join("left", "\n")
    use = F.coalesce((F.length(cleaned) >= (1 - max_share) * F.length("text")) | (F.col("copy").isNull() & F.col("left").isNotNull()), F.lit(False))
    return rows.select(
        "doc", F.when(use, cleaned).otherwise(F.col("text")).alias("clean_text"), F.greatest("n_lines", F.lit(0)).cast("long").alias("n_lines"),
        F.when(use, F.col("n_lines") - F.size("left")).otherwise(0).cast("long").alias("n_removed"))


def line_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document of ``documents``: its text without lines found across many sources."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "source")
    return drop_widespread_lines(docs).select(F.col("doc.doc_id").alias("doc_id"), "n_lines", "n_removed",
                                              F.col("clean_text").alias("text"))
