"""Passages that repeat across documents, found with suffix arrays over sampled places.

Every ``LENGTH``-byte string holds a ``SEED``-byte string whose hash is the smallest in it. Equal strings
choose equal places, so it is enough to look at those places (about one byte in 18): two documents
share a string only if they share its seed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from driftwatch.llm.rows import _BYTE_VALUES, _power, byte_buffer, mix, run_hashes, runs, text_slices
from driftwatch.session import cut_lineage

LENGTH, SEED = 50, 16
SPAN = LENGTH - SEED  # a seed can start this far into a string, and the string can go on this far after it
_PAD = 0xFF  # never occurs in UTF-8


def seeds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the seeds of all strings of ``LENGTH`` bytes that lie within one text."""
    n = len(data)
    if n < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[data] * _power("up", n)[:n], dtype=np.uint64)])
    hashes = mix((sums[SEED:] - sums[:-SEED]) * _power("down", n)[: n - SEED + 1])
    end = np.repeat(offsets[1:], np.diff(offsets))
    least = hashes  # of the 35 seeds in each string, by doubling
    for step in (1, 2, 4, 8, 16):
        least = np.minimum(least[:-step], least[step:])
    least = np.minimum(least[: -(SPAN + 1 - 32)], least[SPAN + 1 - 32 :])
    least = np.where(np.arange(len(least)) + LENGTH <= end[: len(least)], least, np.uint64(0))
    # A place is chosen if its hash is the least of some string around it, so the largest of those.
    most = np.concatenate([np.zeros(SPAN, np.uint64), least, np.zeros(SPAN, np.uint64)])
    for step in (1, 2, 4, 8, 16):
        most = np.maximum(most[:-step], most[step:])
    most = np.maximum(most[: -(SPAN + 1 - 32)], most[SPAN + 1 - 32 :])
    at = np.flatnonzero(most[: len(hashes)] == hashes)
    return at, hashes[at]


def _packs(keys: np.ndarray, hashes: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """The hashes of each key as bytes."""
    order = np.argsort(keys, kind="stable")
    keys, hashes = keys[order], hashes[order]
    cuts = np.flatnonzero(np.diff(keys, prepend=-1))
    for a, b in zip(cuts, [*cuts[1:], len(keys)]):
        yield int(keys[a]), hashes[a:b].tobytes()


def _unpack(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64)


def _smaller_nearby(order: list[int], common: list[int], docs: list[int]) -> dict[int, int]:
    """For each entry, the longest common stretch with an entry of a smaller document (-1: none).

    ``order`` lists entries so that ``common[i]`` is what entry i shares with the one before it, and
    entries further apart share the least of what lies between. The nearest smaller document on
    either side is therefore the best; a stack keeps the candidates.
    """
    best = dict.fromkeys(order, -1)
    for step in (1, -1):
        stack: list[tuple[int, int]] = []  # documents ascending, each with what it shares with the one below
        for i in range(len(order)) if step == 1 else range(len(order) - 1, -1, -1):
            shared = common[i] if step == 1 else (common[i + 1] if i + 1 < len(order) else 0)
            doc = docs[order[i]]
            while stack and stack[-1][0] >= doc:
                shared = min(shared, stack.pop()[1])
            if stack:
                best[order[i]] = max(best[order[i]], shared)
            stack.append((doc, shared))
    return best


def _common(rows: np.ndarray) -> np.ndarray:
    """Length of the common start of each row and the one before it (the first: 0)."""
    same = np.cumprod(rows[1:] == rows[:-1], axis=1, dtype=np.uint8).sum(axis=1)
    return np.concatenate([[0], same]).astype(np.int64)


def repeated_stretches(right: np.ndarray, left: np.ndarray, docs: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Of places that share a seed: (place, bytes before it, bytes from it on) also found in a smaller document.

    ``right`` holds the bytes from each place on, ``left`` those before it, backwards. The suffixes are
    sorted and their common prefixes scanned with a stack, which closes the intervals of the
    common-prefix tree from the leaves up. The suffixes of an interval share its prefix; how far they
    agree to the left, where they differ, then gives the maximal repeats through this seed.
    """
    order = np.lexsort(right.T[::-1])
    shared = _common(right[order]).tolist()
    by_left = np.lexsort(left.T[::-1])
    rank = np.empty(len(order), np.int64)
    rank[by_left] = np.arange(len(order))
    docs = docs.tolist()

    def close(first: int, last: int, length: int) -> Iterator[tuple[int, int, int]]:
        members = order[first:last]
        members = members[np.argsort(rank[members])]
        common = _common(left[members]).tolist()
        for place, before in _smaller_nearby(members.tolist(), common, docs).items():
            if before >= 0 and before + length >= LENGTH:
                yield place, before, length

    stack = [(0, 0)]  # (common prefix, first suffix) of the open intervals
    for i in range(1, len(order) + 1):
        length, first = shared[i] if i < len(order) else 0, i - 1
        while stack[-1][0] > length:
            top, first = stack.pop()
            yield from close(first, i, top)
        if length > stack[-1][0]:
            stack.append((length, first))


def _squeezed(table: pa.Table) -> bytes:
    """A table as a compressed Arrow stream."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def _matches(sent: pa.Table) -> pa.Table:
    """Stretches of documents that a smaller document holds too, from all places of some seeds."""
    table = pa.concat_tables([pa.ipc.open_stream(b).read_all() for b in sent["places"].to_pylist()])
    seed, doc, at = (table[c].to_numpy() for c in ("seed", "doc", "at"))
    near = np.frombuffer(b"".join(table["near"].to_pylist()), np.uint8).reshape(len(seed), SPAN + LENGTH)
    left, right = near[:, :SPAN][:, ::-1], near[:, SPAN:]
    room_left, room_right = (left != _PAD).sum(1), (right != _PAD).sum(1)
    # Places with the same surroundings are one class, told apart by its smallest document.
    width = near.shape[1]
    starts = np.arange(len(seed)) * width
    look = np.concatenate([run_hashes(near[a : a + 20_000].ravel(), starts[: len(near[a : a + 20_000])],
                                      starts[: len(near[a : a + 20_000])] + width) for a in range(0, len(seed), 20_000)])
    order = np.lexsort((doc, look, seed))
    new = np.append(True, (seed[order][1:] != seed[order][:-1]) | (look[order][1:] != look[order][:-1]))
    lead = order[new]
    leader = np.empty(len(order), np.int64)
    leader[order] = lead[np.cumsum(new) - 1]
    whole = np.flatnonzero((doc > doc[leader]) & (room_left + room_right >= LENGTH))
    found = [(whole, room_left[whole], room_right[whole])]
    # Classes of one seed stand together in ``lead``.
    cuts = np.append(np.flatnonzero(np.append(True, seed[lead][1:] != seed[lead][:-1])), len(lead))
    part: list[tuple[int, int, int]] = []
    for a, b in zip(cuts[:-1], cuts[1:]):
        if b - a > 1:
            group = lead[a:b]
            part += [(group[i], l, r) for i, l, r in repeated_stretches(right[group], left[group], doc[group])]
    if part:
        place, before, after = np.array(part, np.int64).T
        # What holds for a class's leader holds for its other rows in the same document.
        same = np.flatnonzero(doc == doc[leader])
        same = same[np.argsort(leader[same], kind="stable")]
        low, high = np.searchsorted(leader[same], place), np.searchsorted(leader[same], place, "right")
        rows = same[runs(low, high - low)]
        before, after = np.repeat(before, high - low), np.repeat(after, high - low)
        found.append((rows, np.minimum(before, room_left[rows]), np.minimum(after, room_right[rows])))
    rows, before, after = (np.concatenate(x) for x in zip(*found))
    fits = before + after >= LENGTH
    rows, before, after = rows[fits], before[fits], after[fits]
    return pa.table({"block": table["block"].take(pa.array(rows)).cast(pa.int32()), "doc": pa.array(doc[rows]),
                     "start": pa.array(at[rows] - before), "end": pa.array(at[rows] + after)})


def readable_rest(raw: bytes, gone: np.ndarray) -> str:
    """What remains of a UTF-8 text without the bytes marked as ``gone``, in whole characters.

    A character that is cut in part stays. Where the two sides of a cut would run together, a space parts them.
    """
    edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0)).tolist()
    parts, at = [], 0
    inside = lambda i: i < len(raw) and raw[i] & 0xC0 == 0x80
    for start, end in zip(edges[::2], edges[1::2]):
        while inside(start):
            start += 1
        while inside(end):
            end -= 1
        if start < end:
            parts.append(raw[at:start].decode())
            at = end
    parts.append(raw[at:].decode())
    text = parts[0]
    for part in parts[1:]:
        text += part if not text or not part or text[-1].isspace() or part[0].isspace() else f" {part}"
    return text


def drop_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", readable: bool = False) -> DataFrame:
    """Remove from each document every byte of a 50-byte string that a document with a smaller id holds too.

    Texts are compared as UTF-8 bytes, as they come in; matches never cross documents.

    1. Each part of the input sends the hashes of its seeds to the range they fall in, at most twice per
       block of documents; ranges answer each block with the seeds that occur more than once.
    2. Blocks send the surroundings of those places to the seed's shard. There, suffix arrays and
       their common-prefix intervals give the stretches that a smaller document holds too.
    3. Blocks cut those stretches from their texts.

    Returns one row per input row: ``rest`` (the input row without its text), ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs), ``kept`` (binary: what remains). With ``readable``, ``kept`` is a
    text instead: whole characters, words that a cut would join kept apart, and null for a null text. A null text is
    empty. Rows with the same id don't match each other; a row without an id stays whole.
    """
    spark = docs.sparkSession
    parts = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))  # blocks, ranges and shards, held whole by a task
    block = F.pmod(F.xxhash64(F.col(id_col), F.col(text_col)), F.lit(parts)).cast("int")
    rest = F.struct(*[F.col(c) for c in docs.columns if c != text_col])
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"), rest.alias("rest"), block.alias("block"))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, hashes, held = [], [], 0

        def flush() -> pa.RecordBatch:
            key, seed = np.concatenate(keys), np.concatenate(hashes)
            order = np.lexsort((seed, key))
            key, seed = key[order], seed[order]
            third = np.zeros(len(key), bool)
            third[2:] = (key[2:] == key[:-2]) & (seed[2:] == seed[:-2])
            key, seed = key[~third], seed[~third]
            cuts = np.flatnonzero(np.diff(key // parts, prepend=-1, append=-1))
            blocks = (key % parts).astype(np.uint32)
            return pa.RecordBatch.from_arrays(
                [pa.array((key[cuts[:-1]] // parts).astype(np.int32)),
                 *[pa.array([x[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()) for x in (blocks, seed)]],
                ["range", "blocks", "seeds"])

        for batch in text_slices(batches):
            data, offsets = byte_buffer(batch["text"])
            at, seed = seeds(data, offsets)
            block = batch["block"].to_numpy()[np.searchsorted(offsets, at, "right") - 1].astype(np.int64)
            keys.append((seed % np.uint64(parts)).astype(np.int64) * parts + block)
            hashes.append(seed)
            held += len(seed)
            if held > 500_000:
                yield flush()
                keys, hashes, held = [], [], 0
        if held:
            yield flush()

    def answer(table: pa.Table) -> pa.Table:
        seed = _unpack(table["seeds"])
        block = np.frombuffer(b"".join(table["blocks"].to_pylist()), np.uint32)
        order = np.lexsort((block, seed))
        seed, block = seed[order], block[order]
        twin = np.append(False, seed[1:] == seed[:-1])
        often = twin | np.append(twin[1:], False)
        again = twin & np.append(False, block[1:] == block[:-1])
        packs = list(_packs(block[often & ~again].astype(np.int64), seed[often & ~again]))
        return pa.table({"block": pa.array([b for b, _ in packs], pa.int32()), "seeds": pa.array([p for _, p in packs], pa.binary())})

    asked = rows.where("doc is not null").select("text", "block").mapInArrow(ask, "range int, blocks binary, seeds binary")
    shared = cut_lineage(asked.groupBy("range").applyInArrow(answer, "block int, seeds binary"))

    def surroundings(texts: pa.Table, answers: pa.Table) -> pa.Table:
        known = np.sort(_unpack(answers["seeds"]))
        found = []
        for batch in text_slices(texts.to_batches()) if len(known) else ():
            data, offsets = byte_buffer(batch["text"])
            at, seed = seeds(data, offsets)
            named = ~np.isnan(batch["doc"].to_numpy(zero_copy_only=False).astype(float))
            wanted = named[np.searchsorted(offsets, at, "right") - 1]
            wanted &= known[np.minimum(np.searchsorted(known, seed), len(known) - 1)] == seed
            at, seed = at[wanted], seed[wanted]
            row = np.searchsorted(offsets, at, "right") - 1
            ids = batch["doc"].to_numpy(zero_copy_only=False)
            wide = at[:, None] + np.arange(-SPAN, LENGTH)
            near = data[np.clip(wide, 0, len(data) - 1)] if len(at) else np.zeros((0, SPAN + LENGTH), np.uint8)
            near[(wide < offsets[row][:, None]) | (wide >= offsets[row + 1][:, None])] = _PAD
            flat = pa.FixedSizeBinaryArray.from_buffers(pa.binary(SPAN + LENGTH), len(at), [None, pa.py_buffer(near.tobytes())])
            found.append(pa.table({
                "seed": pa.array(seed), "block": pa.array(np.full(len(at), texts["block"][0].as_py(), np.int32)),
                "doc": pa.array(ids[row].astype(np.int64)), "at": pa.array(at - offsets[row]), "near": flat.cast(pa.binary())}))
        sent = []
        if found:
            found = pa.concat_tables(found)
            shard = (found["seed"].to_numpy() % np.uint64(parts)).astype(np.int32)
            order = np.argsort(shard, kind="stable")
            found, shard = found.take(pa.array(order)), shard[order]
            cuts = np.flatnonzero(np.diff(shard, prepend=-1, append=-1))
            sent = [(int(shard[a]), _squeezed(found.slice(a, b - a))) for a, b in zip(cuts[:-1], cuts[1:])]
        return pa.table({"shard": pa.array([k for k, _ in sent], pa.int32()), "places": pa.array([p for _, p in sent], pa.binary())})

    # Both uses read the same exchange, so texts are shuffled once.
    blocks = rows.repartition(parts, "block")
    places = blocks.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(
        surroundings, "shard int, places binary")
    stretches = places.groupBy("shard").applyInArrow(_matches, "block int, doc long, start long, end long")

    def cut(texts: pa.Table, stretches: pa.Table) -> pa.Table:
        order = np.lexsort((stretches["start"].to_numpy(), stretches["doc"].to_numpy()))
        doc, start, end = (stretches[c].to_numpy()[order] for c in ("doc", "start", "end"))
        out = []
        for own, text in zip(texts["doc"].to_pylist(), texts["text"].to_pylist()):
            raw = np.frombuffer((text or "").encode(), np.uint8)
            stays = np.ones(len(raw) + 1, bool)
            a, b = (np.searchsorted(doc, own, side) for side in ("left", "right")) if own is not None else (0, 0)
            if b > a:
                change = np.bincount(start[a:b], minlength=len(raw) + 1) - np.bincount(end[a:b], minlength=len(raw) + 1)
                stays = np.cumsum(change[: len(raw) + 1]) == 0
            gone = ~stays[: len(raw)]
            left = raw[~gone].tobytes() if not readable else readable_rest(raw.tobytes(), gone) if gone.any() else text
            out.append((len(raw), int(gone.sum()), int((gone & ~np.append(False, gone[:-1])).sum()), left))
        kept_type = pa.string() if readable else pa.binary()
        columns = [pa.array([r[i] for r in out], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.int64(), kept_type))]
        return pa.table([texts["rest"], *columns], ["rest", "n_bytes", "n_removed", "n_spans", "kept"])

    result = StructType([rows.schema["rest"], *[StructField(n, LongType()) for n in ("n_bytes", "n_removed", "n_spans")],
                         StructField("kept", StringType() if readable else BinaryType())])
    return blocks.groupBy("block").cogroup(stretches.groupBy("block")).applyInArrow(cut, result)


def repeat_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document of ``documents``: what is left without passages of earlier documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeats(docs).select(F.col("rest.doc_id").alias("doc_id"), "n_bytes", "n_removed", "n_spans",
                                     F.sha2("kept", 256).alias("kept_sha256"))
