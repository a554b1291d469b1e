"""Byte-level BPE ids of whole texts, encoding each distinct word only once per task."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from driftwatch.llm.rows import WordIndex, byte_buffer, runs

_BYTES = np.arange(256)
_SPACE = np.isin(_BYTES, [9, 10, 11, 12, 13, 32])
_LETTER = np.isin(_BYTES, [*range(65, 91), *range(97, 123)])
_VISIBLE = (_BYTES > 32) & (_BYTES < 127)
_MARK = _VISIBLE & ~_LETTER & ~np.isin(_BYTES, range(48, 58))


def word_starts(data: np.ndarray, offsets: np.ndarray, whole: tuple[bytes, ...] = ()) -> np.ndarray:
    """Places where UTF-8 texts can be cut without changing their tokens.

    The tokenizer's pre-split never joins text across the start of white space, nor from a letter to
    a mark. Cuts are made where the character before is surely no white space: visible ASCII, or a
    letter of the Latin-1 block (first byte C3, but for the two arithmetic signs). The strings in
    ``whole``, which the tokenizer finds before it splits, are not cut, nor parted from what is beside them.
    """
    before, before2 = np.roll(data, 1), np.roll(data, 2)
    accented = (before2 == 0xC3) & (before != 0x97) & (before != 0xB7)
    cut = (_SPACE[data] & (_VISIBLE[before] | accented)) | (_MARK[data] & (_LETTER[before] | accented))
    raw = data.tobytes() if whole else b""
    for content in whole:
        at = raw.find(content)
        while at >= 0:
            cut[at : at + len(content) + 1] = False
            at = raw.find(content, at + 1)
    cut[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(cut)


class WordEncoder:
    """Encodes texts with a byte-level BPE file of the ``tokenizers`` library.

    The ids of up to ``limit`` distinct words are remembered by hash; then the memory starts afresh.
    """

    def __init__(self, path: str, limit: int = 2_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self._added = tuple(t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values())
        self._limit = limit
        self.dtype = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self._forget()

    def _forget(self) -> None:
        self._words = WordIndex()
        self._starts = np.zeros(1, np.int64)  # of each word's ids
        self._ids = np.zeros(0, self.dtype)

    def _learn(self, words: list[str]) -> None:
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        self._starts = np.concatenate([self._starts, self._starts[-1] + np.cumsum([len(x) for x in ids])])
        self._ids = np.concatenate([self._ids, np.array([i for x in ids for i in x], self.dtype)])

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text starts in them (with the end of the last).

        A null text counts as empty. ``end_id``, if given, follows each text.
        """
        if len(self._words) > self._limit:
            self._forget()
        data, offsets = byte_buffer(texts)
        starts = word_starts(data, offsets, self._added)
        place, new = self._words.places(data, starts, np.append(starts[1:], len(data))[: len(starts)])
        if new:
            self._learn(new)
        lengths = self._starts[place + 1] - self._starts[place]
        ids = self._ids[runs(self._starts[place], lengths)]
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)[np.searchsorted(starts, offsets)]
        if end_id is not None:
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
        return ids, offsets


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The encoder of this Python worker for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
