"""Approximate nearest neighbours with an inverted multi-index."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwatch.session import cut_lineage


def fit_codebook(points: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    """k-means centroids of ``points`` (fewer than ``size`` where there are fewer distinct points)."""
    points = np.unique(points, axis=0)
    centres = points[np.random.default_rng(0).permutation(len(points))[:size]]
    for _ in range(rounds):
        nearest = _distances(points, centres).argmin(axis=1)
        sums = np.stack([np.bincount(nearest, points[:, d], len(centres)) for d in range(points.shape[1])], 1)
        counts = np.bincount(nearest, minlength=len(centres))
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances between the rows of two matrices."""
    return np.maximum((a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1), 0)


def nearest_cells(left: np.ndarray, right: np.ndarray, counts: np.ndarray, reach: int) -> list[int]:
    """Cells in ascending order of ``left[i] + right[j]`` until they hold ``reach`` vectors.

    ``left`` and ``right`` are a query's distances to the centroids of each half; a heap holds the
    frontier of the sorted pairs, so only visited pairs are summed.
    """
    by_left, by_right = np.argsort(left, kind="stable"), np.argsort(right, kind="stable")
    heap, seen, cells, held = [(left[by_left[0]] + right[by_right[0]], 0, 0)], {(0, 0)}, [], 0
    while heap and held < reach:
        _, i, j = heapq.heappop(heap)
        cell = int(by_left[i] * len(right) + by_right[j])
        if counts[cell]:
            cells.append(cell)
            held += counts[cell]
        for a, b in ((i + 1, j), (i, j + 1)):
            if a < len(left) and b < len(right) and (a, b) not in seen:
                seen.add((a, b))
                heapq.heappush(heap, (left[by_left[a]] + right[by_right[b]], a, b))
    return cells


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, id_col: str, vector_col: str, *, k: int = 10,
                       centroids: int = 16, fit_rows: int = 20_000, share: float = 0.7, least: int = 1_000, block: int = 20_000) -> DataFrame:
    """The ``k`` nearest of all ``vectors`` found for each of ``queries``, by Euclidean distance.

    The vectors' two halves are quantised apart, with codebooks of ``centroids`` fitted on
    ``fit_rows`` vectors chosen by a hash of their ids; every vector is indexed under its pair of
    centroids. A query visits pairs by summed distance until they hold a ``share`` of all vectors (``least``
    at least), whose exact distances then decide. Cells with more than ``block`` vectors are split into parts that are searched apart, so a
    vector repeated any number of times doesn't gather in a task.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id``, ``score`` (the distance in double
    precision); ties go to the smaller id. Vectors that are null, zero or hold null or non-finite
    components take no part, nor do null ids; rows with the same id and vector count once, and a query never finds its own id.
    """
    usable = (F.size(vector_col) > 0) & F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable &= F.exists(vector_col, lambda x: x != 0) & F.col(id_col).isNotNull()
    clean = lambda df: df.where(F.coalesce(usable, F.lit(False))).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    rows = clean(vectors)
    sample = [r["v"] for r in rows.orderBy(F.xxhash64("id"), "id").limit(fit_rows).collect()]
    result = "query_id long, rank int, vec_id long, score double"
    if not sample:
        return vectors.sparkSession.createDataFrame([], result)
    sample = np.array(sample)
    half = sample.shape[1] // 2
    books = fit_codebook(sample[:, :half], centroids), fit_codebook(sample[:, half:], centroids)
    width = len(books[1])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch["v"])
                cell = _distances(x[:, :half], books[0]).argmin(1) * width + _distances(x[:, half:], books[1]).argmin(1)
                yield pa.RecordBatch.from_arrays([batch["id"], batch["v"], pa.array(cell, pa.int32())], ["id", "v", "cell"])

    index = cut_lineage(rows.mapInArrow(assign, "id long, v array<double>, cell int"))
    counts = np.zeros(len(books[0]) * width, np.int64)
    for r in index.groupBy("cell").count().collect():  # one row per cell at most
        counts[r["cell"]] = r["count"]
    parts = -(-counts // block)
    reach = max(least, int(np.ceil(share * counts.sum())))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch["v"])
            left, right = _distances(x[:, :half], books[0]), _distances(x[:, half:], books[1])
            visits = [(q, c, p) for q in range(len(x)) for c in nearest_cells(left[q], right[q], counts, reach) for p in range(parts[c])]
            query, cell, part = (pa.array(c, pa.int32()) for c in zip(*visits))
            yield pa.RecordBatch.from_arrays([batch["id"].take(query), batch["v"].take(query), cell, part], ["id", "v", "cell", "part"])

    visits = clean(queries).distinct().mapInArrow(visit, "id long, v array<double>, cell int, part int")
    split = F.get(F.array(*[F.lit(int(p)) for p in parts]), F.col("cell"))
    stored = index.withColumn("part", F.pmod(F.xxhash64("id"), split).cast("int"))

    def rerank(query: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        best = []
        if len(query) and len(found):
            found = found.sort_values("id", kind="stable")
            ids, x = found["id"].to_numpy(), np.stack(found["v"].to_numpy())
            again = np.append(False, (ids[1:] == ids[:-1]) & (x[1:] == x[:-1]).all(1))
            ids, x = ids[~again], x[~again]
            for own, v in zip(query["id"], query["v"]):
                distance = np.sqrt(((x - v) ** 2).sum(1))
                distance[ids == own] = np.inf
                top = np.argsort(distance, kind="stable")[:k]
                best += [(own, i, d) for i, d in zip(ids[top], distance[top]) if d < np.inf]
        return pd.DataFrame(best, columns=["query_id", "vec_id", "score"])

    near = visits.groupBy("cell", "part").cogroup(stored.groupBy("cell", "part")).applyInPandas(
        rerank, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return near.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Nearest neighbours of every hundredth of the ``embeddings`` among all of them."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), "vec_id", "embedding")
