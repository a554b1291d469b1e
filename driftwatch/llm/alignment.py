"""Aligns the tokens of two tokenizers over the same text, and counts which ids meet in a corpus.

The first tokenizer is a byte-level BPE file of the ``tokenizers`` library, which sees the text after
one space; the second is a SentencePiece model, which adds that space itself. A link is a pair of
tokens, one of each, whose bytes overlap. Places where a token of each ends cut a text into groups.
"""

from __future__ import annotations

import hashlib
import itertools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from driftwatch.llm.rows import WordIndex, byte_buffer, runs, text_slices
from driftwatch.llm.tokens import tokenizer_file
from driftwatch.session import cut_lineage

#: Text whose links are counted together, in bytes: a task holds so much text at once, or one document.
BLOCK_BYTES = 2 << 20
#: Distinct pieces of text that a task remembers before it starts afresh.
MOST_WORDS = 400_000
#: Ids of the second tokenizer take this many bits in a link's number.
_ID_BITS = 32

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def shared_cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places where both tokenizers surely end a token: at a space that follows a visible character.

    Byte-level splitting never joins a visible character with the white space after it, nor has the second vocabulary
    a piece with a space after another character (:class:`Aligner` checks that). White space beyond ASCII ends in a
    byte of 0x80 to 0xAF, so after such bytes no cut is made. A last single space stays with what is before it.
    """
    before = np.roll(data, 1)
    cut = (data == 32) & ~_SPACE[before] & (before > 32) & ((before < 128) | (before > 0xAF))
    ends = offsets[1:] - 1
    cut[ends[ends >= 0]] = False
    cut[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(cut)


def _byte_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary: visible Latin-1 ones for themselves, the rest from U+0100."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Tokens:
    """The tokens of a tokenizer over many words: ids, the word of each, where it ends, and which words they don't spell."""

    def __init__(self, ids: list[list[int]], vocabulary: Vocabulary, data: np.ndarray, starts: np.ndarray):
        """``data`` holds the words' bytes, word k from ``starts[k]`` to ``starts[k + 1]``.

        A token ends where its own bytes do, also within a character.
        """
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        self.ids = np.fromiter(itertools.chain.from_iterable(ids), np.int64, lengths.sum())
        self.word = np.repeat(np.arange(len(ids)), lengths)
        size = vocabulary.lengths[self.ids]
        before = np.concatenate([[0], np.cumsum(size)])
        first = np.cumsum(lengths) - lengths  # token of each word
        self.ends = before[1:] + (starts[:-1] - before[first])[self.word]
        self.wrong = before[first + lengths] - before[first] != np.diff(starts)
        fits = ~self.wrong[self.word]
        own = vocabulary.data[runs(vocabulary.starts[self.ids[fits]], size[fits])]
        place = runs(starts[:-1][~self.wrong], np.diff(starts)[~self.wrong])
        self.wrong[np.searchsorted(starts, place[own != data[place]], "right") - 1] = True

    def only(self, words: np.ndarray) -> None:
        """Leave out the tokens of other words."""
        kept = words[self.word]
        self.ids, self.word, self.ends = self.ids[kept], self.word[kept], self.ends[kept]


class Vocabulary:
    """The bytes of each id, one after the other."""

    def __init__(self, tokens: list[bytes]):
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.array([len(t) for t in tokens])
        self.starts = np.cumsum(self.lengths) - self.lengths


class Aligner:
    """Aligns texts piece by piece, each distinct piece between two shared cuts only once."""

    def __init__(self, byte_level: str, pieces: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._a = Tokenizer.from_file(byte_level)
        self._a.encode_special_tokens = True
        self._b = sentencepiece.SentencePieceProcessor(model_file=pieces)
        alphabet = _byte_alphabet()
        added = self._a.get_added_tokens_decoder()
        names = [self._a.id_to_token(i) or "" for i in range(max(self._a.get_vocab().values()) + 1)]
        self._a_bytes = Vocabulary([t.encode() if i in added else bytes(alphabet[c] for c in t) for i, t in enumerate(names)])
        pieces = [self._b.id_to_piece(i).replace("▁", " ") for i in range(self._b.get_piece_size())]
        for i, piece in enumerate(pieces):
            if " " in piece.lstrip(" ") and not self._b.is_control(i):
                raise ValueError(f"the piece {piece!r} holds a space after another character")
        self._b_bytes = Vocabulary([bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.encode() for i, p in enumerate(pieces)])
        # Ids as text after each mark that can come before them in the text of a group.
        self._spelled = np.array([[f"{mark}{i}" for i in range(max(len(names), len(pieces)))] for mark in (",", "|", ";", "")], object)
        self._forget()

    def _forget(self) -> None:
        self._words = WordIndex()
        self.groups: list[str | None] = []  # of each piece of text, as text; None if its bytes don't match
        self._counts = np.zeros((0, 4), np.int64)  # tokens of each kind, groups, links
        self._starts = np.zeros(1, np.int64)  # of each piece's links
        self._links = np.zeros(0, np.int64)

    def _learn(self, words: list[str]) -> None:
        """Encode and align new words, all at once."""
        data = np.frombuffer("".join(words).encode(), np.uint8)
        characters = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        starts = characters[np.concatenate([[0], np.cumsum([len(w) for w in words])])]

        # Neither tokenizer is asked for spans, which cost more than the ids: the bytes of the tokens tell where they end.
        a = Tokens([e.ids for e in self._a.encode_batch_fast(words, add_special_tokens=False)], self._a_bytes, data, starts)
        # The second tokenizer adds the space that a word begins with.
        b = Tokens(self._b.encode([w[1:] for w in words], num_threads=1), self._b_bytes, data, starts)
        sound = ~(a.wrong | b.wrong)
        a.only(sound)
        b.only(sound)

        # Between two neighbouring ends lies one token of each kind: the two that overlap there.
        ends = np.union1d(a.ends, b.ends)
        one, other = np.searchsorted(a.ends, ends), np.searchsorted(b.ends, ends)
        links = a.ids[one] << _ID_BITS | b.ids[other]
        shared = np.intersect1d(a.ends, b.ends, assume_unique=True)
        tokens = np.concatenate([a.ids, b.ids])
        group = np.searchsorted(shared, np.concatenate([a.ends, b.ends]))
        side = np.repeat([0, 1], [len(a.ids), len(b.ids)])
        order = np.lexsort((side, group))
        tokens, group, side = tokens[order], group[order], side[order]
        word = np.concatenate([a.word, b.word])[order]
        new_group, new_side, new_word = (np.diff(x, prepend=-1) != 0 for x in (group, side, word))
        mark = np.where(new_word, 3, np.where(new_group, 2, np.where(new_side, 1, 0)))
        spelled = self._spelled[mark, tokens].tolist()
        bounds = np.searchsorted(word, np.arange(len(words) + 1)).tolist()
        self.groups += ["".join(spelled[x:y]) if ok else None for x, y, ok in zip(bounds, bounds[1:], sound.tolist())]

        of_word = lambda places: np.bincount(np.searchsorted(starts, places) - 1, minlength=len(words))
        counts = [np.bincount(a.word, minlength=len(words)), np.bincount(b.word, minlength=len(words)), of_word(shared), of_word(ends)]
        self._counts = np.concatenate([self._counts, np.stack(counts, 1)])
        self._starts = np.concatenate([self._starts, self._starts[-1] + np.cumsum(counts[-1])])
        self._links = np.concatenate([self._links, links])

    def align(self, texts: pa.Array) -> tuple[np.ndarray, list[list[str]], np.ndarray, np.ndarray]:
        """Per text its counts (tokens of each kind, groups, links) and its groups; all links, and the text of each.

        A text that is null or empty, or whose tokens don't spell it, has none of them.
        """
        if len(self._words) > MOST_WORDS:
            self._forget()
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        spaced = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string())))
        data, offsets = byte_buffer(spaced)
        starts = shared_cuts(data, offsets)
        place, new = self._words.places(data, starts, np.append(starts[1:], len(data))[: len(starts)])
        if new:
            self._learn(new)
        bounds = np.searchsorted(starts, offsets)
        groups = [[self.groups[p] for p in place[x:y].tolist()] for x, y in zip(bounds[:-1], bounds[1:])]
        sound = np.array([None not in g for g in groups], bool)
        groups = [g if ok else [] for g, ok in zip(groups, sound)]
        text_of = np.repeat(np.arange(len(groups)), np.diff(bounds))
        place, text_of = place[sound[text_of]], text_of[sound[text_of]]
        counts = np.zeros((len(groups), 4), np.int64)
        np.add.at(counts, text_of, self._counts[place])
        lengths = self._starts[place + 1] - self._starts[place]
        return counts, groups, self._links[runs(self._starts[place], lengths)], np.repeat(text_of, lengths)


_aligners: dict[tuple[str, str], Aligner] = {}


def aligner(byte_level: str, pieces: str) -> Aligner:
    """The aligner of this Python worker for two vocabulary files."""
    if (byte_level, pieces) not in _aligners:
        _aligners[byte_level, pieces] = Aligner(byte_level, pieces)
    return _aligners[byte_level, pieces]


def token_groups(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """The groups of each document in order: ``doc_id``, ``place``, and the ids of both tokenizers, ``a`` and ``b``.

    ``docs`` has ``doc_id`` and ``text``. A text that is null or empty, or that the tokens don't spell (as it
    holds U+2581, which the pieces use for a space), has no rows.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            _, groups, _, _ = aligner(byte_level, pieces).align(batch["text"])
            split = [[g.split("|") for part in parts for g in part.split(";")] for parts in groups]
            ids = lambda side: pa.array([[int(i) for i in g[side].split(",")] for parts in split for g in parts], pa.list_(pa.int32()))
            doc = np.repeat(np.arange(len(split)), [len(parts) for parts in split])
            place = np.concatenate([np.arange(len(parts)) for parts in split])
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(doc)), pa.array(place.astype(np.int64)), ids(0), ids(1)],
                                             ["doc_id", "place", "a", "b"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, "doc_id long, place long, a array<int>, b array<int>")


_BLOCK = """block long, doc_id array<long>, counts array<long>, groups_sha256 array<string>,
            link array<long>, docs array<long>, ends array<int>, link_of array<int>, times array<int>"""


def _blocks(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """One row per block of documents: its distinct links, in how many of its documents each is, and which links each document has."""
    arrow = to_arrow_schema(StructType.fromDDL(_BLOCK))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(text_slices(batches, size=BLOCK_BYTES)):
            counts, groups, links, text_of = aligner(byte_level, pieces).align(batch["text"])
            prints = [hashlib.sha256(";".join(g).encode()).hexdigest() if g else "" for g in groups]
            distinct, link = np.unique(links, return_inverse=True)
            held, times = np.unique(text_of * max(len(distinct), 1) + link, return_counts=True)
            text, link = held // max(len(distinct), 1), held % max(len(distinct), 1)
            row = [first + number, batch["doc_id"], counts.ravel(), prints, distinct, np.bincount(link, minlength=len(distinct)),
                   np.searchsorted(text, np.arange(len(groups)), "right").astype(np.int32), link.astype(np.int32), times.astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, arrow)], schema=arrow)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(gather, _BLOCK)


def alignment_summary(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """How the two tokenizers align in each document, and how usual its links are in all of ``docs``.

    Columns: ``doc_id``; tokens of each kind, ``n_a`` and ``n_b``; ``n_groups``; ``n_links``; ``n_best``, links
    whose ids meet in as many documents as any link of their first id does; ``count_sum``, the number of documents that
    hold the same link, summed over the links; ``groups_sha256`` of the groups as text. A text without tokens has zeros and an empty text.
    Each row counts as a document of its own, also if its ``doc_id`` is null or repeated.

    Links are counted by block of some thousand documents, so a link costs one row for each block that holds it, not
    one for each document. A block looks up only its own links, in whatever number it has of them.
    """
    blocks = cut_lineage(_blocks(docs, byte_level, pieces))
    held = blocks.select("block", F.arrays_zip("link", "docs").alias("held")).select("block", F.inline("held"))
    counts = held.groupBy("link").agg(F.sum("docs").alias("count"))
    first_id = Window.partitionBy(F.shiftright("link", _ID_BITS))
    counts = cut_lineage(counts.withColumn("best", F.col("count") == F.max("count").over(first_id)))
    known = held.join(counts, "link").groupBy("block").agg(F.sort_array(F.collect_list(F.struct("link", "count", "best"))).alias("known"))
    known = known.select("block", F.col("known.count").alias("count"), F.col("known.best").alias("best"))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                array = {c: batch[c][k].values for c in batch.schema.names if c != "block" and batch[c][k].is_valid}
                value = {c: v.to_numpy(zero_copy_only=False) for c, v in array.items() if c not in ("doc_id", "groups_sha256")}
                ends, links = value["ends"], value["link_of"]
                best = np.zeros(len(links) + 1, np.int64)
                total = best.copy()
                if len(links):
                    best[1:] = np.cumsum(value["best"][links] * value["times"])
                    total[1:] = np.cumsum(value["count"][links] * value["times"])
                own = [np.diff(x[ends], prepend=0) for x in (best, total)]
                counts = value["counts"].reshape(-1, 4)
                yield pa.RecordBatch.from_arrays(
                    [array["doc_id"], *[pa.array(c) for c in (*counts.T, *own)], array["groups_sha256"]],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    whole = blocks.drop("link", "docs").join(known, "block", "left")
    return whole.mapInArrow(sums, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


def alignment_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Alignment of the byte-level and the SentencePiece vocabulary over all ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return alignment_summary(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
