"""Segmentations of text into the pieces of a SentencePiece vocabulary: counts and samples.

Both work on words: a text, with one space put before it, is cut where white space begins after
another character. No piece spans such a cut, so each distinct word's lattice is solved once per task.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.llm.rows import WordIndex, byte_buffer, mix, runs, text_slices
from driftwatch.llm.tokens import tokenizer_file

#: How much worse than the worst piece an unknown character scores.
UNKNOWN_PENALTY = 10.0


class Vocabulary:
    """Pieces with spaces as spaces, their scores, and an Aho-Corasick automaton that finds them."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.bytes: list[bytes] = []
        self.byte_id = np.zeros(256, np.int64)
        self.found = ahocorasick.Automaton(ahocorasick.STORE_INTS)  # of each piece: id * 256 + length
        self.single: set[str] = set()
        self.scores = [model.get_score(i) for i in range(model.get_piece_size())]
        self.worst = 0.0
        for i, score in enumerate(self.scores):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_id[int(piece[3:5], 16)] = i
                self.bytes.append(bytes([int(piece[3:5], 16)]))
                continue
            if model.is_control(i) or model.is_unknown(i):
                self.bytes.append(b"")
                continue
            text = piece.replace("▁", " ")
            if " " in text.lstrip(" "):
                raise ValueError("a piece has a space after another character, so texts can't be cut at spaces")
            self.bytes.append(text.encode())
            self.found.add_word(text, i << 8 | len(text))
            self.worst = min(self.worst, score)
            if len(text) == 1:
                self.single.add(text)
        self.found.make_automaton()


def spaced_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of the texts, each non-empty one after a space; word starts and ends; first word of each text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    prefix = pc.if_else(pc.equal(pc.binary_length(texts), 0), pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string()))
    data, offsets = byte_buffer(pc.binary_join_element_wise(prefix, texts, pa.scalar("", pa.large_string())))
    cut = (data == 32) & (np.roll(data, 1) != 32)
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(cut)
    return data, starts, np.append(starts[1:], len(data))[: len(starts)], np.searchsorted(starts, offsets)


class PieceCounter:
    """Counts the pieces of the best segmentation without building it."""

    def __init__(self, path: str, limit: int = 3_000_000):
        self._vocabulary, self._limit = Vocabulary(path), limit
        self._forget()

    def _forget(self) -> None:
        self._words, self._counts = WordIndex(), np.zeros(0, np.int64)

    def count_word(self, word: str) -> int:
        """Pieces of the highest-scoring path; among equal scores, the longest last piece wins.

        An unknown character costs the worst score less a penalty and counts one piece per UTF-8 byte.
        """
        v = self._vocabulary
        best, count, at = [0.0] + [None] * len(word), [0] * (len(word) + 1), 0
        unknown = v.worst - UNKNOWN_PENALTY

        def close(end: int) -> None:
            # Characters up to ``end`` get their unknown path, which starts last and so loses ties.
            nonlocal at
            while at < end:
                char = word[at]
                if char not in v.single and (best[at + 1] is None or best[at] + unknown > best[at + 1]):
                    best[at + 1], count[at + 1] = best[at] + unknown, count[at] + len(char.encode())
                at += 1

        for last, match in v.found.iter(word):  # by end; the longest first
            close(last)
            start, end, score = last + 1 - (match & 255), last + 1, v.scores[match >> 8]
            if best[end] is None or best[start] + score > best[end]:
                best[end], count[end] = best[start] + score, count[start] + 1
        close(len(word))
        return count[-1]

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of pieces of each text."""
        if len(self._words) > self._limit:
            self._forget()
        data, starts, ends, bounds = spaced_words(texts)
        place, new = self._words.places(data, starts, ends)
        self._counts = np.concatenate([self._counts, np.array([self.count_word(w) for w in new], np.int64)])
        return np.diff(np.concatenate([[0], np.cumsum(self._counts[place])])[bounds])


class PieceSampler:
    """Draws segmentations with probability proportional to the product of their pieces' weights.

    The vocabulary's scores are negative merge ranks; by Zipf's law a piece of rank r weighs
    1 / (r + 2), raised to ``sharpness``. Forward filtering sums the weights of all paths to each character
    of a word; backward sampling then walks from its end, for all words of a batch at once.
    """

    def __init__(self, path: str, sharpness: float = 1.0, limit: int = 300_000):
        self._vocabulary, self._limit = Vocabulary(path), limit
        self._size = np.array([len(b) for b in self._vocabulary.bytes])
        self._begin = np.cumsum(self._size) - self._size
        self._flat = np.frombuffer(b"".join(self._vocabulary.bytes), np.uint8)
        self._weight = -sharpness * np.log(2.0 - np.array(self._vocabulary.scores))
        self._unknown = -sharpness * np.log(2.0 - self._vocabulary.worst + UNKNOWN_PENALTY)
        self._single = np.array(sorted(map(ord, self._vocabulary.single)), np.uint32)
        self._forget()

    def _forget(self) -> None:
        self._words = WordIndex()
        self._last = np.zeros(0, np.int64)  # the node of each word's last character; every character is a node
        # Steps back from all nodes, by node: node number plus cumulative chance, node reached (-1: none), piece.
        self._chance, self._to, self._piece = np.zeros(0), np.zeros(0, np.int32), np.zeros(0, np.int32)
        self._nodes = 0

    def _learn(self, words: list[str]) -> None:
        text = "".join(words)
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        first = np.repeat(np.cumsum(sizes) - sizes, sizes)  # of each character, its word's first
        node, match = np.fromiter(chain.from_iterable(self._vocabulary.found.iter(text)), np.int64).reshape(-1, 2).T
        length, piece = match & 255, match >> 8
        weight = self._weight[piece]
        # Characters that are no piece stand as one step, numbered after the pieces.
        odd = np.flatnonzero(~np.isin(points, self._single))
        if len(odd):
            node, length = np.append(node, odd), np.append(length, np.ones_like(odd))
            piece = np.append(piece, points[odd].astype(np.int64) + len(self._size))
            weight = np.append(weight, np.full(len(odd), self._unknown))
        start = node - length + 1
        inside = start >= first[node]  # runs of spaces could reach into the word before
        order = np.lexsort((node, node - first[node]))
        order = order[inside[order]]
        node, start, piece, weight = node[order], start[order], piece[order], weight[order]
        to = np.where(start == first[node], -1, start - 1)

        # Filter forward, the k-th characters of all words at a time.
        total, chance = np.zeros(len(points) + 1), np.zeros(len(node))  # total[-1]: the empty path
        levels = np.flatnonzero(np.diff(node - first[node], prepend=-1, append=-1))
        for a, b in zip(levels[:-1], levels[1:]):
            mass = total[to[a:b]] + weight[a:b]
            begin = np.flatnonzero(np.diff(node[a:b], prepend=-1))
            ways = np.diff(np.append(begin, b - a))
            top = np.maximum.reduceat(mass, begin)
            mass = np.exp(mass - np.repeat(top, ways))
            whole = np.add.reduceat(mass, begin)
            total[node[a:b][begin]] = top + np.log(whole)
            so_far = np.cumsum(mass)
            part = (so_far - np.repeat(so_far[begin] - mass[begin], ways)) / np.repeat(whole, ways)
            part[begin + ways - 1] = 1.0
            chance[a:b] = part
        order = np.argsort(node, kind="stable")
        node, to = node[order] + self._nodes, to[order]
        self._last = np.concatenate([self._last, np.cumsum(sizes) - 1 + self._nodes])
        self._chance = np.concatenate([self._chance, node + chance[order]])
        self._to = np.concatenate([self._to, np.where(to < 0, -1, to + self._nodes).astype(np.int32)])
        self._piece = np.concatenate([self._piece, piece[order].astype(np.int32)])
        self._nodes += len(points)

    def _spelled(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters that are no piece by their byte pieces."""
        odd = np.flatnonzero(ids >= len(self._size))
        if not len(odd):
            return ids, offsets
        raw = [chr(i - len(self._size)).encode() for i in ids[odd].tolist()]
        sizes = np.ones(len(ids), np.int64)
        sizes[odd] = [len(r) for r in raw]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        spelled = np.repeat(ids, sizes)
        spelled[runs(ends[odd], sizes[odd])] = self._vocabulary.byte_id[np.frombuffer(b"".join(raw), np.uint8)]
        return spelled, ends[offsets]

    def sample(self, texts: pa.Array, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in a row, and where each text's begin. ``keys`` seed each text's draws."""
        if len(self._words) > self._limit:
            self._forget()
        data, starts, ends, bounds = spaced_words(texts)
        place, new = self._words.places(data, starts, ends)
        if new:
            self._learn(new)
        n = np.diff(bounds)
        seed = mix(np.repeat(mix(keys.astype(np.uint64)), n) + runs(np.zeros_like(n), n).astype(np.uint64))
        word = np.argsort(place, kind="stable")  # equal words together: their steps lie close in memory
        node, step, drawn = self._last[place[word]], 0, []
        while len(word):
            # 28 bits, so that adding a node's number doesn't round up to the next node.
            chance = (mix(seed[word] ^ mix(np.full(1, step, np.uint64))) >> np.uint64(36)) * 2.0**-28
            way = np.searchsorted(self._chance, node + chance, "right")
            drawn.append((word, self._piece[way]))
            node = self._to[way]
            word, node, step = word[node >= 0], node[node >= 0], step + 1
        sizes = np.zeros(len(place), np.int64)
        for w, _ in drawn:
            sizes[w] += 1
        after = np.cumsum(sizes)
        ids = np.zeros(after[-1] if len(after) else 0, np.int32)
        for k, (w, piece) in enumerate(drawn):
            ids[after[w] - 1 - k] = piece
        return self._spelled(ids, np.concatenate([[0], after])[bounds].astype(np.int64))

    def decode(self, ids: np.ndarray) -> bytes:
        """The UTF-8 text of one document's pieces."""
        return self._flat[runs(self._begin[ids], self._size[ids])].tobytes()[1:]


_solvers: dict[tuple, object] = {}


def _solver(kind: type, *args):
    """This Python worker's solver of a kind."""
    if (kind, *args) not in _solvers:
        _solvers[kind, *args] = kind(*args)
    return _solvers[kind, *args]


def count_pieces(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Number of unigram pieces of each whole text: the id column and ``n_pieces`` (null or empty text: 0)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            n = _solver(PieceCounter, model).count(batch["text"])
            yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(n, pa.int64())], ["doc", "n_pieces"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    return rows.mapInArrow(count, "doc long, n_pieces long").withColumnRenamed("doc", id_col)


def sample_pieces(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text", *, seed: int = 0,
                  sharpness: float = 1.0) -> DataFrame:
    """One random segmentation of each whole text, the same for the same id, text and ``seed`` everywhere.

    Returns the id column, ``ids`` (piece ids), ``text_crc32`` of the text decoded from them, and
    ``lossless``, whether that is the text itself. A null or empty text has no pieces; a null id
    draws like id 0.
    """

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sampler = _solver(PieceSampler, model, sharpness)
            keys = np.asarray(pc.fill_null(batch["doc"], 0)).astype(np.uint64) + np.uint64(seed) * np.uint64(0xD6E8FEB86659FD93)
            ids, offsets = sampler.sample(batch["text"], keys)
            decoded = [sampler.decode(ids[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
            same = [d == (t or "").encode() for d, t in zip(decoded, batch["text"].to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch["doc"], pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids)),
                 pa.array([zlib.crc32(d) for d in decoded], pa.int64()), pa.array(same)], ["doc", "ids", "text_crc32", "lossless"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    drawn = rows.mapInArrow(draw, "doc long, ids array<int>, text_crc32 long, lossless boolean")
    return drawn.withColumnRenamed("doc", id_col)


def sampled_segmentations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A reproducible random segmentation of each of ``documents``, decoded again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return sample_pieces(docs, tokenizer_file("piece_bpe_32k.model"))


def piece_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of unigram pieces of each of ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return count_pieces(docs, tokenizer_file("piece_bpe_32k.model"))
