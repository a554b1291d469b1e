"""Detector for "N qualifying events within a duration, without overlapping matches".

Semantics, per key (or over all rows when there is no key):

1. Number the qualifying events 1, 2, ... in ``order`` (time first, then tie-breakers).
2. Event i closes a *candidate* -- events i-N+1 .. i -- when its time minus the
   time of event i-N+1 is below the duration (strict).
3. Candidates are taken in order of i; one is *accepted* when its first event
   comes after the last event of the previously accepted candidate.

Non-qualifying events never break a run; an expired first event only takes
itself out of play (with N = 4 and D = 60 s, events at 0, 50, 70, 80, 90 s
match once, on the last four).

How it runs on Spark, for any key skew and also for one unkeyed sequence:

* rows are numbered per key from per-bucket counts and a prefix sum
  (:mod:`driftwatch.operators.ordered`), never by a window over a whole key;
* the numbered rows are cut into chunks of ``chunk_rows`` consecutive rows,
  each carrying a copy of the N - 1 rows before it, and candidates come from a
  sliding window inside each chunk;
* acceptance is a left-to-right scan whose only state at a chunk edge is how
  many rows of the next chunk are still covered by the last accepted match
  (0 .. N-1). Each chunk's exit state is computed for every entry state at
  once with the ``aggregate`` higher-order function, the small per-chunk maps
  are folded in order per key (as a tree of groups when a key has many
  chunks), and a final sorted per-partition scan marks the accepted
  candidates of each chunk from its true entry state.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftwatch.operators.ordered import null_safe_join, number_rows_by_time
from driftwatch.session import cut_lineage, deal_out, ship_by_value

# The acceptance scan and the map folds run in Python workers; ship this
# module's code with the job so executors need no installed copy.
ship_by_value(__name__)

# Rows per chunk. Bounds the rows one sliding-window task sorts and the
# length of the candidate list one acceptance map folds over.
CHUNK_ROWS = 50_000
# Chunk maps of one key are folded in one group up to this many; beyond,
# they are composed in groups of this size first (recursively).
FOLD_GROUP = 4_096

EVENT_TIME = "_t"


@dataclass(frozen=True)
class Rule:
    """A repetition rule: ``occurrences`` qualifying events within ``duration_ms``."""

    occurrences: int
    duration_ms: int

    def __post_init__(self) -> None:
        if self.occurrences is None or self.occurrences < 1:
            raise ValueError("occurrences must be at least 1")
        if self.duration_ms is None or self.duration_ms <= 0:
            raise ValueError("duration_ms must be positive")


def _as_keys(keys: list[str] | None) -> list[str]:
    return list(keys) if keys else []


def numbered_events(
    events: DataFrame,
    keys: list[str],
    order: list[str],
    carry: list[str],
    extra: list[str] | None = None,
) -> tuple[DataFrame, int]:
    """Qualifying events with their per-key position ``_rn`` (1-based) and time ``_t`` in microseconds, and how many there are."""
    extra = extra or []
    cols = list(dict.fromkeys(keys + order + carry + extra))
    # The qualifying events feed several aggregates and joins below; cut the
    # lineage once so the upstream decode runs once.
    staged = cut_lineage(events.select(*cols)).withColumn(EVENT_TIME, F.unix_micros(F.col(order[0])))
    rows = staged.count()
    return number_rows_by_time(staged, keys, [EVENT_TIME] + order[1:], F.col(EVENT_TIME), "_rn", rows=rows), rows


def candidate_rows(
    events: DataFrame,
    keys: list[str] | None,
    order: list[str],
    carry: list[str],
    n_col: Column,
    duration_us_col: Column,
    max_n: int,
    chunk_rows: int = CHUNK_ROWS,
    extra: list[str] | None = None,
) -> DataFrame:
    """Every candidate: an event closing N qualifying events whose span is below the duration.

    ``events`` holds only qualifying events. ``n_col`` and ``duration_us_col``
    may vary by key (one rule per key); ``max_n`` bounds ``n_col``.
    Output: keys, extra columns, ``_rn``, ``_g`` (chunk), ``_n``,
    ``_span_us`` and ``events`` (the N carried events, in order).
    """
    keys = _as_keys(keys)
    extra = list(extra or [])
    k = max(chunk_rows, max_n)
    staged = events.withColumn("_n", n_col).withColumn("_d", duration_us_col)
    numbered, rows = numbered_events(staged, keys, order, carry, extra + ["_n", "_d"])
    numbered = numbered.withColumn("_g", F.floor((F.col("_rn") - 1) / k).cast("bigint"))
    pos = F.pmod(F.col("_rn") - 1, F.lit(k))
    copies = F.when(pos >= k - (max_n - 1), F.array(F.col("_g"), F.col("_g") + 1)).otherwise(F.array(F.col("_g")))
    spread = deal_out(numbered.withColumn("_cg", F.explode(copies)), rows, *keys, "_cg")
    frame = Window.partitionBy(*keys, "_cg").orderBy("_rn").rowsBetween(-(max_n - 1), 0)
    carried = F.struct(*[F.col(c) for c in carry], F.col(EVENT_TIME))
    window_events = F.collect_list(carried).over(frame)
    with_frame = spread.withColumn("_frame", window_events).where(F.col("_cg") == F.col("_g"))
    last_n = F.when(F.size("_frame") >= F.col("_n"), F.slice("_frame", -F.col("_n"), F.col("_n")))
    with_events = with_frame.withColumn("events", last_n)
    span = F.col(EVENT_TIME) - F.col("events")[0][EVENT_TIME]
    out = with_events.withColumn("_span_us", span).where(
        F.col("events").isNotNull() & (F.col("_span_us") < F.col("_d"))
    )
    return out.select(*keys, *extra, "_rn", "_g", "_n", "_span_us", "events", F.lit(k).alias("_k"))


def _chunk_maps(cands: DataFrame, keys: list[str], rows: int | None = None) -> DataFrame:
    """Per chunk with candidates: the exit state for every entry state 0 .. N-1.

    State s means the first s rows of the chunk are still covered by the last
    accepted match, i.e. the next accepted candidate must end at or after
    row ``r0 + s``. Folding candidate j: accept when ``j >= e + N``, then
    ``e = j`` (e is the last accepted end for each entry state).
    """
    dealt = deal_out(cands.select(*keys, "_g", "_rn", "_n", "_k"), rows, *keys, "_g")
    grouped = dealt.groupBy(*keys, "_g").agg(
        F.array_sort(F.collect_list("_rn")).alias("_js"), F.first("_n").alias("_n"), F.first("_k").alias("_k")
    )
    r0 = F.col("_g") * F.col("_k") + 1
    r1 = r0 + F.col("_k")
    n = F.col("_n")
    init = F.transform(F.sequence(F.lit(0), n - 1), lambda s: r0 + s - n)
    folded = F.aggregate(
        "_js", init, lambda acc, j: F.transform(acc, lambda e: F.when(j >= e + n, j).otherwise(e))
    )
    exit_states = F.transform(folded, lambda e: F.greatest(F.lit(0), e + n - r1).cast("int"))
    return grouped.select(*keys, "_g", exit_states.alias("_map"))


def _fold_schema(keys_schema: list[T.StructField]) -> T.StructType:
    return T.StructType(keys_schema + [T.StructField("_g", T.LongType()), T.StructField("_entry", T.IntegerType())])


def _expand(pdf: pd.DataFrame, start_slot: int | None, start_entry: int) -> np.ndarray:
    """Entry state of each chunk in ``pdf`` (sorted by _g) given the entry state at ``start_slot``."""
    gs = pdf["_g"].to_numpy()
    maps = pdf["_map"].to_list()
    entries = np.zeros(len(gs), dtype=np.int32)
    prev_g, prev_entry = None, 0
    for i, g in enumerate(gs):
        if prev_g is None:
            entry = start_entry if (start_slot is not None and g == start_slot) else 0
        elif g == prev_g + 1:
            entry = int(maps[i - 1][prev_entry])
        else:
            entry = 0
        entries[i] = entry
        prev_g, prev_entry = g, entry
    return entries


def _compose(pdf: pd.DataFrame, first_slot: int, last_slot: int) -> list[int]:
    """Composite map of the chunks in ``pdf`` over slots first_slot .. last_slot (absent chunks reset to 0)."""
    gs = pdf["_g"].to_numpy()
    maps = pdf["_map"].to_list()
    n = len(maps[0])
    v = np.arange(n) if gs[0] == first_slot else np.zeros(n, dtype=np.int64)
    prev = None
    for g, m in zip(gs, maps):
        if prev is not None and g != prev + 1:
            v = np.zeros(n, dtype=np.int64)
        v = np.asarray(m, dtype=np.int64)[v]
        prev = g
    if gs[-1] != last_slot:
        v = np.zeros(n, dtype=np.int64)
    return [int(x) for x in v]


def _fold(maps: DataFrame, keys: list[str]) -> DataFrame:
    """Entry state of every chunk, each key's chunks folded in order in one row: most keys have a single chunk."""
    start = F.struct(
        F.lit(-2).cast("bigint").alias("g"), F.lit(0).alias("exit"), F.array().cast("array<struct<_g:bigint,_entry:int>>").alias("found")
    )

    def step(acc: Column, chunk: Column) -> Column:
        entry = F.when(chunk["_g"] == acc["g"] + 1, acc["exit"]).otherwise(F.lit(0))
        found = F.array(F.struct(chunk["_g"].alias("_g"), entry.alias("_entry")))
        return F.struct(chunk["_g"].alias("g"), chunk["_map"][entry].alias("exit"), F.concat(acc["found"], found).alias("found"))

    chunks = maps.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("_g", "_map"))).alias("_chunks"))
    return chunks.select(*keys, F.inline(F.aggregate("_chunks", start, step, lambda acc: acc["found"])))


def _resolve_entries(maps: DataFrame, keys: list[str], fold_group: int = FOLD_GROUP) -> DataFrame:
    """True entry state of every chunk that has candidates, by folding the chunk maps in order per key."""
    key_fields = [f for f in maps.schema.fields if f.name in keys]
    out_schema = _fold_schema(key_fields)
    largest = maps.groupBy(*keys).count().agg(F.max("count")).first()[0] if keys else maps.count()
    if not largest or largest <= fold_group:
        return _fold(maps, keys)

    # Too many chunks for one group: compose groups of chunks, resolve the
    # groups recursively, then expand each group from its entry state.
    with_parent = maps.withColumn("_p", F.floor(F.col("_g") / fold_group).cast("bigint"))
    parent_schema = T.StructType(
        key_fields + [T.StructField("_g", T.LongType()), T.StructField("_map", T.ArrayType(T.IntegerType()))]
    )

    def compose(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_g")
        p = int(pdf["_p"].iloc[0])
        row = {c: pdf[c].iloc[0] for c in keys}
        row["_g"] = p
        row["_map"] = _compose(pdf, p * fold_group, p * fold_group + fold_group - 1)
        return pd.DataFrame([row], columns=keys + ["_g", "_map"])

    parent_maps = with_parent.groupBy(*keys, "_p").applyInPandas(compose, parent_schema)
    parent_entries = _resolve_entries(parent_maps, keys, fold_group).withColumnRenamed("_g", "_p").withColumnRenamed(
        "_entry", "_pentry"
    )
    joined = null_safe_join(with_parent, parent_entries, keys + ["_p"], "left")

    def expand(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_g")
        p = int(pdf["_p"].iloc[0])
        pentry = pdf["_pentry"].iloc[0]
        pentry = 0 if pd.isna(pentry) else int(pentry)
        return pdf[keys + ["_g"]].assign(_entry=_expand(pdf, p * fold_group, pentry))

    return joined.groupBy(*keys, "_p").applyInPandas(expand, out_schema)


def _accept_scan(keys: list[str]):
    """Per-partition scan over candidates sorted by (keys, chunk, row): yields the accepted ones.

    Of consecutive candidates, every N-th is accepted, from the first that the last match leaves free.
    """
    chunk = keys + ["_g"]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_chunk: tuple | None = None
        last_end = 0
        for pdf in batches:
            if pdf.empty:
                continue
            groups = pdf.groupby(chunk, dropna=False, sort=False).ngroup().to_numpy()
            rns, ns = pdf["_rn"].to_numpy(), pdf["_n"].to_numpy()
            entry_ends = (pdf["_g"] * pdf["_k"] + 1 + pdf["_entry"] - pdf["_n"]).to_numpy()
            new_chunk = np.diff(groups, prepend=-1) != 0
            new_chunk[0] = _identity(pdf, chunk, 0) != open_chunk
            open_chunk = _identity(pdf, chunk, -1)
            breaks = new_chunk | (np.diff(rns, prepend=rns[0] - 1) != 1)
            starts = np.flatnonzero(breaks | (np.arange(len(pdf)) == 0))
            keep = np.zeros(len(pdf), dtype=bool)
            for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(pdf)]):
                if new_chunk[start]:
                    last_end = int(entry_ends[start])
                n = int(ns[start])
                first = start + max(0, last_end + n - int(rns[start]))
                if first < end:
                    keep[first:end:n] = True
                    last_end = int(rns[first + (end - 1 - first) // n * n])
            if keep.any():
                yield pdf.loc[keep, keys + ["_rn"]]

    return scan


def _identity(pdf: pd.DataFrame, columns: list[str], row: int) -> tuple:
    values = (pdf[c].iloc[row] for c in columns)
    return tuple(None if pd.isna(v) else v for v in values)


def accepted_matches(
    events: DataFrame,
    keys: list[str] | None,
    order: list[str],
    carry: list[str],
    n_col: Column,
    duration_us_col: Column,
    max_n: int,
    chunk_rows: int = CHUNK_ROWS,
    extra: list[str] | None = None,
    fold_group: int = FOLD_GROUP,
) -> DataFrame:
    """Accepted matches over qualifying ``events``: keys, extra columns, ``_span_us`` and ``events``."""
    keys = _as_keys(keys)
    key_cols = keys if keys else ["_unkeyed"]
    staged = events if keys else events.withColumn("_unkeyed", F.lit(0))
    cands = candidate_rows(staged, key_cols, order, carry, n_col, duration_us_col, max_n, chunk_rows, extra)
    cands = cut_lineage(cands)
    rows = cands.count()
    maps = _chunk_maps(cands, key_cols, rows)
    entries = _resolve_entries(maps, key_cols, fold_group)
    slim = null_safe_join(cands.select(*key_cols, "_g", "_rn", "_n", "_k"), entries, key_cols + ["_g"], rows=rows)
    ordered = deal_out(slim, rows, *key_cols, "_g").sortWithinPartitions(*key_cols, "_g", "_rn")
    key_fields = [f for f in cands.schema.fields if f.name in key_cols]
    accepted_schema = T.StructType(key_fields + [T.StructField("_rn", T.LongType())])
    accepted = ordered.mapInPandas(_accept_scan(key_cols), accepted_schema)
    # Both sides hold a row of a key once. A semi-join would be moved below the shuffle that bounds its tasks.
    matches = null_safe_join(cands, accepted, key_cols + ["_rn"], rows=rows)
    return matches.drop("_unkeyed") if not keys else matches


def detect(
    events: DataFrame,
    condition: Column,
    rule: Rule,
    keys: list[str] | None = None,
    order: list[str] | None = None,
    carry: list[str] | None = None,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Apply one rule to the events satisfying ``condition`` (null counts as false)."""
    order = order or ["ts", "partition", "offset"]
    carry = carry or ["ts", "partition", "offset", "device_type", "device_id", "temp"]
    qualifying = events.where(F.coalesce(condition, F.lit(False)))
    return accepted_matches(
        qualifying,
        keys,
        order,
        carry,
        F.lit(rule.occurrences),
        F.lit(rule.duration_ms * 1000),
        rule.occurrences,
        chunk_rows,
    )


def candidates(
    events: DataFrame,
    condition: Column,
    rule: Rule,
    keys: list[str] | None = None,
    order: list[str] | None = None,
    carry: list[str] | None = None,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Every candidate run of one rule, before overlapping candidates are resolved."""
    order = order or ["ts", "partition", "offset"]
    carry = carry or ["ts", "partition", "offset", "device_type", "device_id", "temp"]
    qualifying = events.where(F.coalesce(condition, F.lit(False)))
    keys = _as_keys(keys)
    key_cols = keys if keys else ["_unkeyed"]
    staged = qualifying if keys else qualifying.withColumn("_unkeyed", F.lit(0))
    out = candidate_rows(
        staged,
        key_cols,
        order,
        carry,
        F.lit(rule.occurrences),
        F.lit(rule.duration_ms * 1000),
        rule.occurrences,
        chunk_rows,
    )
    return out.drop("_unkeyed") if not keys else out


# --- presenting matches -------------------------------------------------------------


def _joined(field: str, sep: str = " ") -> Column:
    return F.array_join(F.transform("events", lambda e: e[field].cast("string")), sep)


def match_summary(matches: DataFrame, keys: list[str], time_name: str = "ts") -> DataFrame:
    """One row per match: keys, first/last time, partition and offset, and the temps in order."""
    first, last = F.col("events")[0], F.element_at("events", -1)
    return matches.select(
        *keys,
        first[time_name].alias(f"first_{time_name}"),
        last[time_name].alias(f"last_{time_name}"),
        first["partition"].alias("first_partition"),
        first["offset"].alias("first_offset"),
        last["partition"].alias("last_partition"),
        last["offset"].alias("last_offset"),
        _joined("temp").alias("temps"),
    )


def devices_joined(sep: str = " ") -> Column:
    """'type/id' of each matched event in order, joined by ``sep``."""
    return F.array_join(
        F.transform("events", lambda e: F.concat(e["device_type"], F.lit("/"), e["device_id"])), sep
    )


def match_event_rows(matches: DataFrame, ident: list[str]) -> DataFrame:
    """One row per event of each match, with its position (0-based) in the match."""
    return matches.select(*ident, F.posexplode("events").alias("position", "e")).select(
        *ident,
        F.col("position").cast("int").alias("position"),
        F.col("e.partition").alias("partition"),
        F.col("e.offset").alias("offset"),
        F.col("e.device_type").alias("device_type"),
        F.col("e.device_id").alias("device_id"),
        F.col("e.ts").alias("ts"),
        F.col("e.temp").alias("temp"),
    )
