"""Best-fit packing of token pieces into sequences with several capacities."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwatch.llm.rows import text_slices
from driftwatch.llm.tokens import encoder, tokenizer_file
from driftwatch.session import cut_lineage


@dataclass(frozen=True)
class Capacities:
    """What one sequence holds at most, and how much each residual counts when a sequence is chosen.

    Attention cost is the sum of squared piece lengths. ``None`` leaves a capacity unbounded. By default tokens decide, and of
    sequences with about as much room, one with few and short pieces is spared for later.
    """

    tokens: int = 1024
    pieces: int | None = 1024
    attention: int | None = 1024**2
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    by: str = "norm"  # or "dot"


@dataclass
class Bins:
    """``count`` sequences with the same pieces, lengths in order."""

    lengths: tuple[int, ...]
    count: int


def plan_bins(counts: dict[int, int], room: Capacities) -> list[Bins]:
    """Best-fit decreasing over a histogram of piece lengths.

    Pieces of one length need alike amounts of every capacity, so sequences with equal contents are
    kept as one entry and filled together; the work depends on the number of lengths, not of pieces.
    For each length, longest first, the fitting sequences with the smallest weighted norm of what
    would be left (``by="norm"``), or the largest weighted dot product of need and residual
    (``by="dot"``), take a piece each.
    """
    unbounded = float("inf")
    limits = np.array([room.tokens, room.pieces or unbounded, room.attention or unbounded], float)
    scale = np.where(np.isinf(limits), 1.0, limits)
    weights = np.where(np.isinf(limits), 0.0, np.array(room.weights))
    bins: list[Bins] = []
    left = np.zeros((0, 3))
    for length in sorted(counts, reverse=True):
        need, rest = np.array([length, 1, length * length], float), counts[length]
        if (need > limits).any():
            raise ValueError(f"a piece of {length} tokens exceeds the capacity of a sequence")
        while rest:
            fits = np.flatnonzero((left >= need).all(axis=1))
            if len(fits):
                after = np.where(weights > 0, (left[fits] - need) / scale, 0.0)
                if room.by == "dot":
                    rank = -(weights * np.where(weights > 0, left[fits] / scale, 0.0) * need / scale).sum(axis=1)
                else:
                    rank = (weights * after**2).sum(axis=1)
                chosen = fits[np.argmin(rank)]
                old = bins[chosen]
                moved = min(rest, old.count)
                new = Bins((*old.lengths, length), moved)
                if moved == old.count:
                    bins[chosen], left[chosen] = new, left[chosen] - need
                else:
                    old.count -= moved
                    bins.append(new)
                    left = np.vstack([left, left[chosen] - need])
                rest -= moved
                continue
            # No sequence has room: open new ones and fill each before the next.
            per = int(min(np.floor(limits / need).min(), rest))
            opened = rest // per
            bins.append(Bins((length,) * per, opened))
            left = np.vstack([left, limits - per * need])
            rest -= opened * per
    return bins


def _slots(bins: list[Bins]) -> dict[int, np.ndarray]:
    """For each length, runs of places for its pieces: (first rank, first sequence, offset)."""
    runs: dict[int, list[tuple[int, int, int]]] = {}
    taken: dict[int, int] = {}
    first = 0
    for b in bins:
        offset = 0
        for length in b.lengths:
            runs.setdefault(length, []).append((taken.get(length, 0), first, offset))
            taken[length] = taken.get(length, 0) + b.count
            offset += length
        first += b.count
    return {length: np.array(r, np.int64) for length, r in runs.items()}


PIECES = pa.schema([("row", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                    ("ids_crc32", pa.int64())])


def token_pieces(docs: DataFrame, id_col: str, text_col: str, tokenizer: str, size: int, end_id: int) -> DataFrame:
    """Pieces of at most ``size`` tokens: ``row`` (the document's id), piece, start, length, ids_crc32.

    Only documents longer than ``size`` are cut; their first piece takes what is over.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(tokenizer)
        for batch in text_slices(batches):
            ids, offsets = known.encode(batch["text"], end_id)
            ids = memoryview(np.ascontiguousarray(ids, "<u4"))
            n = np.diff(offsets)
            pieces = -(-n // size)
            doc = np.repeat(np.arange(len(n)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            end = n[doc] - (pieces[doc] - 1 - piece) * size
            start = np.maximum(end - size, 0)
            crc = [zlib.crc32(ids[a:b]) for a, b in zip((offsets[doc] + start).tolist(), (offsets[doc] + end).tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch["row"].take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start), pa.array(end - start),
                 pa.array(crc, pa.int64())], schema=PIECES)

    rows = docs.select(F.col(id_col).cast("long").alias("row"), F.col(text_col).alias("text"))
    return rows.mapInArrow(cut, "row long, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", *,
                   room: Capacities = Capacities(), end_id: int = 2) -> DataFrame:
    """Place every document in as few sequences as best-fit finds, under every capacity of ``room``.

    Texts are encoded once; what is written and shuffled from there on are a few numbers per piece.
    The plan is made from the histogram of piece lengths (at most ``room.tokens`` rows reach the
    driver), and each piece finds its place from its rank among the pieces of its length. Ranks
    are counted per written part and length and added up over the parts, so no length gathers in a task.

    Returns one row per piece: the id column, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id``, ``offset``. A null or empty text is one piece holding the end token. Repeated
    rows are packed each for itself; a null id stays null.
    """
    pieces = token_pieces(docs, id_col, text_col, tokenizer, room.tokens, end_id)
    pieces = cut_lineage(pieces.withColumn("part", F.spark_partition_id()))
    parts = cut_lineage(pieces.groupBy("length", "part").agg(F.count("*").alias("n")))
    counts = {r["length"]: r["n"] for r in parts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = _slots(plan_bins(counts, room))

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("part", "length").orderBy("row", "piece", "start", "ids_crc32")
    ranked = pieces.withColumn("rank", F.row_number().over(within) - 1).join(parts, ["part", "length"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch[c].to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            sequence, offset = np.zeros_like(length), np.zeros_like(length)
            for n in np.unique(length):
                of, runs = np.flatnonzero(length == n), slots[int(n)]
                run = runs[np.searchsorted(runs[:, 0], rank[of], "right") - 1]
                sequence[of], offset[of] = run[:, 1] + rank[of] - run[:, 0], run[:, 2]
            kept = [batch[c] for c in ("row", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence), pa.array(offset)],
                                             [*PIECES.names, "sequence_id", "offset"])

    ranked = ranked.select("row", "piece", "start", "length", "ids_crc32", (F.col("rank") + F.col("before")).alias("rank"))
    placed = ranked.mapInArrow(
        place, "row long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
    return placed.withColumnRenamed("row", id_col)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All of ``documents`` packed into sequences of at most 1024 tokens."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))
