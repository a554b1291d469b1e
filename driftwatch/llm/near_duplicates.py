"""Near-duplicate documents by MinHash bands, odd sketches and a check on full shingle sets."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.llm.graph import components
from driftwatch.llm.rows import byte_buffer, mix, run_hashes, text_slices
from driftwatch.session import cut_lineage

BANDS, ROWS = 32, 4
SAMPLES = BANDS * ROWS
SKETCH_BITS = 512

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_random = np.random.default_rng(7)
_PLACE = _random.integers(1, 1 << 62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SAMPLE = _random.integers(1, 1 << 31, SAMPLES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed ``size``-word shingles of each text, sorted, and where each text's begin.

    Words are cut at ASCII white space, with A-Z lower-cased. A text with fewer words has one
    shingle, the whole sequence; one without words has none.
    """
    data, offsets = byte_buffer(texts)
    data = _LOWER[data]
    word = ~_SPACE[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    starts = np.flatnonzero(word & (first[:-1] | ~np.concatenate([[False], word[:-1]])))
    ends = np.flatnonzero(word & (first[1:] | ~np.concatenate([word[1:], [False]]))) + 1
    words = run_hashes(data, starts, ends)
    bounds = np.searchsorted(starts, offsets)
    sets = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        n = min(size, b - a)
        total = np.zeros(b - a - n + 1 if n else 0, np.uint64)
        for k in range(n):
            total += words[a + k : b - n + k + 1] * _PLACE[k]
        sets.append(np.unique(mix(total + np.uint64(n))))
    return (np.concatenate(sets) if sets else words[:0]), np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)


def _sign(shingles: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each non-empty set: a 128-bit fingerprint, its band hashes and its odd sketch."""
    at = bounds[:-1]
    print_ = np.stack([np.add.reduceat(mix(shingles ^ _PLACE[62]), at), np.add.reduceat(mix(shingles ^ _PLACE[63]), at)], 1)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    samples = np.stack([np.minimum.reduceat(short * a, at) for a in _SAMPLE], 1).astype(np.uint64)
    bands = np.zeros((len(at), BANDS), np.uint64)
    for r in range(ROWS):
        bands += samples[:, r::ROWS] * _PLACE[r]
    bands = mix(bands + np.arange(BANDS, dtype=np.uint64) * _PLACE[10])
    # Each sample flips one bit; samples that two sets share cancel out in the XOR of their sketches.
    bit = mix(samples * _PLACE[11] + np.arange(SAMPLES, dtype=np.uint64) * _PLACE[12]) % np.uint64(SKETCH_BITS)
    sketch = np.zeros((len(at), SKETCH_BITS // 64), np.uint64)
    for k in range(SAMPLES):
        sketch[np.arange(len(at)), bit[:, k] // np.uint64(64)] ^= np.uint64(1) << (bit[:, k] % np.uint64(64))
    return print_, bands, sketch


def _lists(rows: np.ndarray) -> pa.Array:
    flat = pa.array(np.ascontiguousarray(rows).view(np.int64).ravel())
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), flat)


def _signatures(docs: DataFrame, size: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            shingles, bounds = shingle_sets(batch["text"], size)
            n = np.diff(bounds)
            full = np.flatnonzero(n)
            columns = [np.zeros((len(n), w), np.uint64) for w in (2, BANDS, SKETCH_BITS // 64)]
            if len(full):
                for column, values in zip(columns, _sign(shingles, np.append(bounds[:-1][full], bounds[-1]))):
                    column[full] = values
            yield pa.RecordBatch.from_arrays(
                [batch["doc"], pa.array(n), pa.array([x.tobytes() for x in columns[0]], pa.binary()), *map(_lists, columns[1:])],
                ["doc", "n_shingles", "print", "bands", "sketch"])

    return docs.mapInArrow(sign, "doc long, n_shingles long, print binary, bands array<long>, sketch array<long>")


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full shingle sets are similar enough."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text_a"):
            (x, at_x), (y, at_y) = shingle_sets(batch["text_a"], size), shingle_sets(batch["text_b"], size)
            same = np.array([len(np.intersect1d(x[a:b], y[c:d], assume_unique=True))
                             for a, b, c, d in zip(at_x[:-1], at_x[1:], at_y[:-1], at_y[1:])], np.int64)
            union = np.diff(at_x) + np.diff(at_y) - same
            yield batch.select(["a", "b"]).filter(pa.array((100 * same >= percent * union) & (same > 0)))

    left = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(check, "a long, b long")


def _texts_of(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The texts of the ``wanted`` documents, as a written table of ``node`` and ``text``.

    Most documents are like no other. Spark can leave their texts out of the exchange by a Bloom filter of the wanted ids (8 MB at
    most), which by default it only builds from small tables for very large ones.
    """
    settings = {"enabled": "true", "creationSideThreshold": "10g", "applicationSideScanSizeThreshold": "0"}
    conf, prefix = rows.sparkSession.conf, "spark.sql.optimizer.runtime.bloomFilter."
    before = {k: conf.get(prefix + k) for k in settings}
    try:
        for k, v in settings.items():
            conf.set(prefix + k, v)
        return cut_lineage(rows.join(wanted, "doc", "left_semi").select(F.col("doc").alias("node"), "text").distinct())
    finally:
        for k, v in before.items():
            conf.set(prefix + k, v)


def _differences(stars: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """What each ``node`` and its ``hub`` do not share (``apart``), and the sizes of their sets.

    Shingles that the hub lacks come first, as few other nodes have them; both parts are sorted.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text_a"):
            (x, at_x), (y, at_y) = shingle_sets(batch["text_a"], size), shingle_sets(batch["text_b"], size)
            apart = []
            for a, b, c, d in zip(at_x[:-1], at_x[1:], at_y[:-1], at_y[1:]):
                hub, node = x[a:b], y[c:d]
                apart.append(np.concatenate([np.setdiff1d(node, hub, True), np.setdiff1d(hub, node, True)]).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["hub"], batch["node"], pa.array(np.diff(at_x)), pa.array(np.diff(at_y)), pa.array(apart, pa.list_(pa.int64()))],
                ["hub", "node", "n_hub", "n_node", "apart"])

    # Without renamed columns, both joins read one exchange of the texts.
    x, y = texts.alias("x"), texts.alias("y")
    both = stars.alias("star").join(x, F.expr("star.hub = x.node")).join(y, F.expr("star.node = y.node"))
    return both.select("star.hub", "star.node", F.col("x.text").alias("text_a"), F.col("y.text").alias("text_b")).mapInArrow(
        compare, "hub long, node long, n_hub long, n_node long, apart array<long>")


def _pairs_around_hubs(stars: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes around one hub that may be linked though they are in different components.

    One node of such a pair, X, is not linked with the hub. With ``c = (1 - s) / (1 + s)`` for a
    threshold s, sets x and y are linked if they differ in at most c (|x| + |y|) shingles, so what
    X and Y have apart from the hub must overlap, by at least (|X| + |Y| - c (|x| + |y|)) / 2 and by s / (1 + s)
    of Y. Shingles that only one node has apart can't be in the overlap and are left out. The others are looked up
    rarest first, until the rest has no room for the overlap, so an edit that many nodes share seldom pairs them.
    """
    near, far = 100 - percent, 100 + percent
    stars = stars.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    hubs = found.select(F.col("node").alias("hub"), F.col("component").alias("of_hub"))
    stars = stars.join(hubs, "hub", "left").withColumn("outside", F.col("component") != F.coalesce("of_hub", "hub"))
    mixed = stars.where("outside").select("hub").distinct()
    need = F.size("apart") * far - F.col("n_node") * near
    shingles = stars.join(mixed, "hub", "left_semi").select(
        "hub", "node", "component", "outside", F.size("apart").alias("n"), need.alias("need"), F.explode("apart").alias("shingle"))
    about = F.struct("component", "outside", "n", "need").alias("about")
    shingles = cut_lineage(shingles.select("hub", "node", about, F.xxhash64("hub", "shingle").alias("key")))
    shared = shingles.groupBy("key").agg(F.count("*").alias("nodes")).where("nodes > 1")
    rarest_first = F.sort_array(F.collect_list(F.struct("nodes", "key")))
    lists = shingles.join(shared, "key").groupBy("hub", "node").agg(F.first("about").alias("about"), rarest_first.alias("keys"))
    left = F.size("keys") - F.col("place")
    places = lists.select("*", F.posexplode("keys").alias("place", "found")).select(
        "found.key", "node", "about.*", (left * 2 * far - F.col("about.need")).alias("room"), left.alias("left"))
    places = cut_lineage(places.where(F.col("outside") | (F.col("left") * far >= F.col("n") * percent)).drop("n", "left"))
    x, y = places.alias("x"), places.alias("y")
    return x.join(y, F.expr("""x.key = y.key and x.node < y.node and x.component <> y.component and (x.outside or y.outside)
                               and x.need <= y.room and y.need <= x.room""")).select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))


def _alike(most_bits: int):
    """Condition on two sketches: their XOR has at most ``most_bits`` bits."""
    bits = F.aggregate(F.zip_with("sketch_a", "sketch_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)
    return bits <= most_bits


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, words: int = 5,
                          percent: int = 80, slack: float = 0.3) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Documents with equal sets become one node. Nodes that share a MinHash band (32 bands of 4; at a
    similarity of 0.8 one pair in 20 million shares none) are candidates. Odd sketches, parity
    bitmaps of the MinHash samples, estimate a candidate pair's similarity from the bits of their XOR; pairs
    below the threshold by more than ``slack`` (six standard errors) go, all others are checked on full sets.

    No band emits all its pairs. First each node is compared with the best-connected node of each of
    its bands, the hub, which joins groups of copies around their original. Other nodes of a band can
    only be linked if they differ from the hub in the same places; those differences are looked up in an index.

    Returns one row per input row: the id column, ``n_shingles``, ``component_id`` (smallest id
    reachable) and ``kept`` (whether that is the row's own id). A null text or one without words has
    no shingles and stands alone. A row without an id is linked with nothing: null component, kept.
    Rows with the same id count as one document.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    signed = cut_lineage(_signatures(rows, words))
    linked = signed.where("n_shingles > 0 and doc is not null")
    first = linked.groupBy("print").agg(F.min(F.struct("doc", "bands", "sketch")).alias("first"))
    first = cut_lineage(first.select("print", F.col("first.doc").alias("node"), "first.bands", "first.sketch"))
    # Both sides of the join read one exchange, as they use the same columns.
    bands = first.select("node", F.explode(F.array_distinct("bands")).alias("band")).repartition("band")
    sizes = bands.groupBy("band").agg(F.count("*").alias("n"), F.min("node").alias("low"), F.max("node").alias("high"))
    bands = cut_lineage(bands.join(sizes.where("low < high").select("band", "n"), "band"))

    degree = bands.groupBy("node").agg(F.sum("n").alias("degree"))
    sketches = cut_lineage(first.join(degree, "node").select("node", "sketch", "degree"))
    texts = _texts_of(rows, sketches.where("degree > 1").select(F.col("node").alias("doc")))

    delta = 2 * SAMPLES * (1 - percent / 100 + slack)
    most_bits = math.ceil(SKETCH_BITS / 2 * (1 - math.exp(-2 * delta / SKETCH_BITS)))

    ranked = bands.join(sketches.select("node", "degree").distinct(), "node")
    hubs = ranked.groupBy("band").agg(F.max(F.struct("degree", (-F.col("node")).alias("minus"))).alias("top"))
    stars = bands.join(hubs, "band").select((-F.col("top.minus")).alias("hub"), "node").where("hub <> node").distinct()
    stars = cut_lineage(_differences(stars, texts, words))
    linked_to_hub = F.size("apart") * (100 + percent) <= (F.col("n_hub") + F.col("n_node")) * (100 - percent)
    links = stars.where(linked_to_hub).select(F.col("hub").alias("a"), F.col("node").alias("b"))
    found = components(links)

    left = sketches.select(F.col("node").alias("a"), F.col("sketch").alias("sketch_a"))
    right = sketches.select(F.col("node").alias("b"), F.col("sketch").alias("sketch_b"))
    rest = _pairs_around_hubs(stars, found, percent).distinct()
    rest = cut_lineage(rest.join(left, "a").join(right, "b").where(_alike(most_bits)).select("a", "b").distinct())
    late = cut_lineage(_confirmed(rest, texts, words, percent))
    if not late.isEmpty():
        found = components(links.union(late))

    groups = first.join(found, "node", "left").select("print", F.coalesce("component", "node").alias("component"))
    # Rows with one id are one document, whichever of its texts is linked.
    own = linked.select("print", "doc").join(groups, "print").groupBy("doc").agg(F.min("component").alias("component"))
    out = signed.select("doc", "n_shingles").join(own, "doc", "left")
    component = F.coalesce("component", "doc")
    return out.select(F.col("doc").alias(id_col), "n_shingles", component.alias("component_id"),
                      F.coalesce(component == F.col("doc"), F.lit(True)).alias("kept"))


def near_duplicate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group of each of ``documents``, on four-word shingles."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicate_groups(docs, words=4)
