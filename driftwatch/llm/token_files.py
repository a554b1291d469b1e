"""Token ids in Arrow files of equal-length sequences, for random access without copying."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs, ipc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwatch.llm.rows import text_slices
from driftwatch.llm.tokens import encoder, tokenizer_file
from driftwatch.session import cut_lineage, scratch_path

#: Sequences in each record batch of a file (its last batch may have fewer).
BATCH = 256


def _schema(size: int, dtype: np.dtype) -> pa.Schema:
    return pa.schema([("ids", pa.list_(pa.from_numpy_dtype(dtype), size)), ("mask", pa.list_(pa.bool_(), size))])


class SequenceWriter:
    """Writes a run of token ids as sequences of ``size`` ids; the mask is false where the last is padded."""

    def __init__(self, sink, size: int, dtype: np.dtype):
        self._schema, self._size, self._dtype = _schema(size, dtype), size, dtype
        self._file = ipc.new_file(sink, self._schema)
        self._rest: list[np.ndarray] = []
        self._waiting = 0

    def add(self, ids: np.ndarray) -> None:
        self._rest.append(ids)
        self._waiting += len(ids)
        whole = BATCH * self._size
        if self._waiting >= whole:
            ids = np.concatenate(self._rest)
            for at in range(0, len(ids) - whole + 1, whole):
                self._write(ids[at : at + whole])
            self._rest = [ids[len(ids) // whole * whole :]]
            self._waiting = len(self._rest[0])

    def _write(self, ids: np.ndarray) -> None:
        padded = np.zeros(-(-len(ids) // self._size) * self._size, self._dtype)
        padded[: len(ids)] = ids
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), self._size) for x in (padded, np.arange(len(padded)) < len(ids))]
        self._file.write_batch(pa.record_batch(lists, schema=self._schema))

    def close(self) -> None:
        if self._waiting:
            self._write(np.concatenate(self._rest))
        self._file.close()


class SequenceReader:
    """Reads any stretch of the ids in a file; a local file is mapped, not read."""

    def __init__(self, path: str):
        store, inner = fs.FileSystem.from_uri(path)
        source = pa.memory_map(inner) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(inner)
        self._file = ipc.open_file(source)
        self._whole = BATCH * self._file.schema.field("ids").type.list_size
        self._at, self._ids = -1, None

    def _batch(self, i: int) -> np.ndarray:
        if i != self._at:
            self._at, self._ids = i, self._file.get_batch(i)["ids"].flatten().to_numpy()
        return self._ids

    def read(self, start: int, count: int) -> np.ndarray:
        parts = []
        while count > 0:
            batch, at = divmod(start, self._whole)
            part = self._batch(batch)[at : at + count]
            parts.append(part)
            start, count = start + len(part), count - len(part)
        return parts[0] if len(parts) == 1 else np.concatenate(parts) if parts else np.zeros(0, np.uint16)


def full_uri(spark: SparkSession, path: str) -> str:
    """A path as Spark resolves it, with the store that holds it, in the form ``store://host/path``."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    uri = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(found).toUri()
    return f"{uri.getScheme()}://{uri.getAuthority() or ''}{uri.getPath()}"


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", *,
                      size: int = 2048, end_id: int = 2) -> DataFrame:
    """Encode all documents and write their ids, in ascending order of id, to Arrow files in ``folder``.

    ``folder`` is a URI or path that all executors share. Documents are range-partitioned by id, and
    each partition writes one file, named afresh by every attempt; the returned index only names
    files of attempts that succeeded, so a repeated task leaves at most an unused file.

    Returns the index, one row per document: ``doc`` (its id), ``file``, ``at`` (its first id within the
    file), ``n_tokens``, ``start`` (ids of all documents before it). A null or empty text is the end
    token alone. Null ids come first; rows with equal ids are neighbours in any order.
    """
    folder = full_uri(docs.sparkSession, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, writer, at = encoder(tokenizer), None, 0
        for batch in text_slices(batches):
            if writer is None:
                store, inner = fs.FileSystem.from_uri(folder)
                store.create_dir(inner)
                name = f"{uuid.uuid4().hex}.arrow"
                sink = store.open_output_stream(f"{inner}/{name}")
                writer = SequenceWriter(sink, size, known.dtype)
            ids, offsets = known.encode(batch["text"], end_id)
            writer.add(ids)
            yield pa.RecordBatch.from_arrays(
                [batch["doc"], batch["part"], pa.array([f"{folder}/{name}"] * batch.num_rows), pa.array(at + offsets[:-1]),
                 pa.array(np.diff(offsets))], ["doc", "part", "file", "at", "n_tokens"])
            at += len(ids)
        if writer is not None:
            writer.close()
            sink.close()

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    rows = rows.repartitionByRange(parts, "doc").sortWithinPartitions("doc").withColumn("part", F.spark_partition_id())
    index = cut_lineage(rows.mapInArrow(write, "doc long, part int, file string, at long, n_tokens long"))
    # One row per file: its ids in all, and those of the files before it.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    files = files.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return index.join(files, "part").select("doc", "file", "at", "n_tokens", (F.col("before") + F.col("at")).alias("start"))


def read_checksums(index: DataFrame) -> DataFrame:
    """Read every indexed document's ids back from its file and add ``ids_crc32`` (ids as 32-bit integers)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for batch in batches:
            crcs = []
            for path, at, n in zip(*(batch[c].to_pylist() for c in ("file", "at", "n_tokens"))):
                if path != name:
                    name, file = path, SequenceReader(path)
                crcs.append(zlib.crc32(np.ascontiguousarray(file.read(at, n), "<u4")))
            yield pa.RecordBatch.from_arrays([batch["doc"], batch["start"], batch["n_tokens"], pa.array(crcs, pa.int64())],
                                             ["doc", "start", "n_tokens", "ids_crc32"])

    parts = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = index.repartitionByRange(parts, "start").sortWithinPartitions("start")
    return ordered.mapInArrow(read, "doc long, start long, n_tokens long, ids_crc32 long")


def token_file_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the ids of all ``documents`` to token files, and describe each document from the files."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    index = write_token_files(docs, scratch_path(spark, "token-files"), tokenizer_file("byte_bpe_50k.json"))
    return read_checksums(index).withColumnRenamed("doc", "doc_id")
