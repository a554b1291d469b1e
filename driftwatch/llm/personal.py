"""Finds personal data in texts: by patterns first, then by a model that reads a document as a whole.

The patterns find e-mail addresses, IP addresses, payment cards and phone numbers that are written out in
full. A skip-chain conditional random field adds what they miss, such as a number repeated without its prefix:
tokens that stand side by side, or that recur anywhere in the document, influence each other's label.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.llm.rows import text_slices

KINDS = ("email", "ip", "card", "phone")
NONE = len(KINDS)  # the label of tokens that are no personal data
LABELS = NONE + 1
UNKNOWN = -1  # in training only

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Whole runs of digits, so that a long run without a dot after it is read once.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TOKEN = re.compile(r"[A-Za-z0-9@+(][A-Za-z0-9@+()._%-]*")


class Span(NamedTuple):
    """A stretch of text, in characters, and the number of its kind."""

    start: int
    kind: int
    end: int


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of those before it."""
    total = sum(map(int, digits[-1::-2])) + sum(int(d) * 2 - 9 * (d > "4") for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses around each @, from the left; a name doesn't reach into the address before it."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            end = found.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, in order. A number that fails its check is left out as a whole."""
    found = [Span(start, 0, end) for start, end in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p) <= 3 and int(p) <= 255 for p in (q.lstrip("0") or "0" for q in m[0].split("."))):
            found.append(Span(m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append(Span(m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            found.append(Span(m.start(), 3, m.end()))
    return sorted(found)


def _unclear(text: str) -> list[tuple[int, int]]:
    """Rows of numbers too long for one card, which may be several: the patterns can't tell, so nothing is learnt from them."""
    return [m.span() for m in _CARD.finditer(text) if len(m[0]) > 19 and len(_digits(m[0])) > 19]


# --- a document as a graph of tokens --------------------------------------------------


@dataclass
class Graph:
    """The tokens of a document that hold a digit or an @, in order, and which of them are linked.

    ``beside`` and ``again`` give for each token the next one that it is linked with, or -1: its neighbour, if only
    a space or nothing is between them, and the next token with the same name or number.
    """

    spans: list[tuple[int, int]]
    traits: list[tuple[str, ...]]
    labels: list[int]  # by the patterns
    beside: list[int]
    again: list[int]


def _traits(token: str) -> tuple[str, ...]:
    """What the model sees of a token: its make-up in a few classes, none of them the text itself."""
    digits = _digits(token)
    n = len(digits)
    size = next(name for most, name in ((0, "0"), (3, "1-3"), (6, "4-6"), (8, "7-8"), (11, "9-11"), (19, "12-19"), (n, "20-")) if n <= most)
    other = {c for c in token if not c.isdigit()}
    letters = any(c.isalpha() for c in other)
    parts = token.split(".")
    return (
        f"digits {size}{' and letters' if letters else ''}",
        f"check digit {12 <= n <= 19 and not letters and luhn(digits)}",
        f"address {len(parts) == 4 and all(p.isdigit() and len(p) <= 3 and int(p) <= 255 for p in parts)}",
        f"at {'@' in other} {'.' in token.partition('@')[2]}",
        f"plus {token[0] == '+'}",
        f"brackets {'(' in other and ')' in other}",
        f"hyphen {'-' in other}",
        f"dots {min(len(parts) - 1, 4)}",
    )


def _name(token: str) -> str | None:
    """What a token has in common with other spellings of the same thing; None if that says too little.

    Of an address it is the part before the @, of a number its digits.
    """
    name = token.partition("@")[0].lower()
    if any(c.isalpha() for c in name):
        return name if len(name) > 3 else None
    name = _digits(name)
    return name if len(name) > 3 else None


def token_graph(text: str, found: list[Span]) -> Graph:
    """The graph of a document in which the patterns found ``found``."""
    graph = Graph([], [], [], [], [])
    latest: dict[str, int] = {}
    first = 0
    reach = [0, *np.maximum.accumulate([s.end for s in found]).tolist()]
    for m in _TOKEN.finditer(text):
        token = m[0].rstrip("._%-(+")
        if not any(c in "0123456789@" for c in token):
            continue
        start, end, k = m.start(), m.start() + len(token), len(graph.spans)
        while first < len(found) and reach[first + 1] <= start:
            first += 1
        kinds = [s.kind for s in _until(found, first, end) if s.end > start]
        name = _name(token)
        if k and start - graph.spans[-1][1] < 2 and not text[graph.spans[-1][1] : start].strip(" "):
            graph.beside[-1] = k
        if name and name in latest:
            graph.again[latest[name]] = k
        if name:
            latest[name] = k
        graph.spans.append((start, end))
        graph.traits.append(_traits(token))
        graph.labels.append(kinds[0] if kinds else NONE)
        graph.beside.append(-1)
        graph.again.append(-1)
    return graph


def _until(found: list[Span], first: int, end: int) -> Iterator[Span]:
    while first < len(found) and found[first].start < end:
        yield found[first]
        first += 1


# --- the model ------------------------------------------------------------------------


@dataclass
class Model:
    """Weights of a trait for each label, and of a pair of labels on tokens side by side or with one name."""

    traits: dict[str, np.ndarray]
    beside: np.ndarray
    again: np.ndarray

    def scores(self, graph: Graph) -> np.ndarray:
        nothing = np.zeros(LABELS)
        return np.array([sum((self.traits.get(t, nothing) for t in traits), nothing) for traits in graph.traits])


def _soft(x: np.ndarray) -> np.ndarray:
    p = np.exp(x - x.max(-1, keepdims=True))
    return p / p.sum(-1, keepdims=True)


def _log_sum(x: np.ndarray) -> np.ndarray:
    top = x.max(0)
    return top + np.log(np.exp(x - top).sum(0))


def beliefs(model: Model, graph: Graph, known: bool = True, sweeps: int = 50, change: float = 1e-4) -> np.ndarray:
    """Probability of each label for each token, by loopy message passing.

    A sweep sends messages along all links from the first token to the last, then back, so a label reaches the other end of
    a document in one sweep. Sweeps go on until no message changes, 50 times at most. With ``known``, tokens
    that the patterns found are sure of their label.
    """
    own = model.scores(graph)
    if known:
        for k, label in enumerate(graph.labels):
            if label != NONE:
                own[k] = -1e3
                own[k, label] = 0
    links = [(k, to, weights) for ends, weights in ((graph.beside, model.beside), (graph.again, model.again))
             for k, to in enumerate(ends) if to >= 0]
    links.sort(key=lambda x: x[:2])
    down, up = np.zeros((len(links), LABELS)), np.zeros((len(links), LABELS))
    total = own.copy()
    for _ in range(sweeps):
        moved = 0.0
        for k, (a, b, weights) in enumerate(links):
            new = _log_sum((total[a] - up[k])[:, None] + weights)
            new -= new.max()
            moved = max(moved, np.abs(new - down[k]).max())
            total[b] += new - down[k]
            down[k] = new
        for k in range(len(links) - 1, -1, -1):
            a, b, weights = links[k]
            new = _log_sum((total[b] - down[k])[:, None] + weights.T)
            new -= new.max()
            moved = max(moved, np.abs(new - up[k]).max())
            total[a] += new - up[k]
            up[k] = new
        if moved < change:
            break
    return _soft(total)


def _situations(graph: Graph) -> Iterator[tuple[str, ...]]:
    """Per token all that its label depends on: traits, then the labels of its neighbours before and after, and of its namesakes."""
    before = {name: [-1] * len(graph.spans) for name in ("beside", "again")}
    for name, back in before.items():
        for k, to in enumerate(getattr(graph, name)):
            if to >= 0:
                back[to] = k
    for k, traits in enumerate(graph.traits):
        around = (before["beside"][k], graph.beside[k], before["again"][k], graph.again[k])
        yield (*traits, *(str(graph.labels[j]) if j >= 0 and graph.labels[j] >= 0 else "" for j in around))


def fit(rows: list[tuple[tuple[str, ...], int, int]], steps: int = 400, rate: float = 0.5, shrink: float = 1e-4) -> Model:
    """Fit the weights to (situation, label, count) rows, by the likelihood of each label given those around it."""
    names = sorted({t for situation, _, _ in rows for t in situation[:-4]})
    number = {t: i for i, t in enumerate(names)}
    x = np.zeros((len(rows), len(names)))
    around = np.zeros((4, len(rows), LABELS))
    y, n = np.zeros((len(rows), LABELS)), np.zeros(len(rows))
    for i, (situation, label, count) in enumerate(rows):
        x[i, [number[t] for t in situation[:-4]]] = 1
        y[i, label], n[i] = 1, count
        for k, other in enumerate(situation[-4:]):
            if other:
                around[k, i, int(other)] = 1
    weights = [np.zeros((len(names), LABELS)), np.zeros((LABELS, LABELS)), np.zeros((LABELS, LABELS))]
    squares = [np.zeros_like(w) for w in weights]
    n = n / max(n.sum(), 1)
    for _ in range(steps):
        w, beside, again = weights
        p = _soft(x @ w + around[0] @ beside + around[1] @ beside.T + around[2] @ again + around[3] @ again.T)
        off = (p - y) * n[:, None]
        slopes = [x.T @ off, around[0].T @ off + off.T @ around[1], around[2].T @ off + off.T @ around[3]]
        for w, slope, square in zip(weights, slopes, squares):
            slope = slope + shrink * w
            square += slope**2
            w -= rate * slope / (np.sqrt(square) + 1e-9)
    return Model(dict(zip(names, weights[0])), weights[1], weights[2])


def _suspect(text: str) -> Column:
    """The text where it has a digit or an @, without which there is no personal data of these kinds."""
    return F.when(F.col(text).rlike("[0-9@]"), F.col(text))


def train(docs: DataFrame) -> Model:
    """Train on what the patterns find in ``docs`` (column ``text``).

    The counts cover all documents. As tokens are told apart by a few classes of traits only, there are some
    thousand different situations at most, and only their counts reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                if text := text.as_py():
                    graph = token_graph(text, pattern_spans(text))
                    for low, high in _unclear(text):
                        for k in range(bisect_left(graph.spans, (low, 0)), bisect_left(graph.spans, (high, 0))):
                            graph.labels[k] = UNKNOWN if graph.labels[k] == NONE else graph.labels[k]
                    seen.update(x for x in zip(_situations(graph), graph.labels) if x[1] != UNKNOWN)
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array([list(s) for s, _ in seen]), pa.array([label for _, label in seen], pa.int32()),
                                              pa.array(list(seen.values()), pa.int64())], ["situation", "label", "n"])

    texts = docs.select(_suspect("text").alias("text")).where("text is not null")
    counts = texts.mapInArrow(count, "situation array<string>, label int, n long").groupBy("situation", "label").agg(F.sum("n").alias("n"))
    return fit(sorted((tuple(r["situation"]), r["label"], r["n"]) for r in counts.collect()))


def model_spans(text: str, model: Model, found: list[Span]) -> list[Span]:
    """What the model adds to the pattern spans ``found``. Neighbouring tokens of one kind are one span."""
    graph = token_graph(text, found)
    if all(label != NONE for label in graph.labels):
        return []
    added: list[Span] = []
    last = -1
    for k, label in enumerate(beliefs(model, graph).argmax(1).tolist()):
        if label == NONE or graph.labels[k] != NONE:
            continue
        start, end = graph.spans[k]
        whole = label in (2, 0, 1)  # a card or an address is one token; a phone number can be several
        if not whole and last == k - 1 and k and added and added[-1].kind == label and graph.beside[last] == k:
            start = added.pop().start
        added.append(Span(start, label, end))
        last = k
    return added


def personal_spans(docs: DataFrame, model: Model) -> DataFrame:
    """Personal data in each document: ``doc_id`` and ``spans``, in order.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A span has a ``kind`` (email, ip, card or phone), ``start`` and
    ``end`` in characters (end exclusive), and ``by_pattern``, false for what ``model`` added. A null or empty text has no
    spans. Texts are read whole; each row has its own result, also if its ``doc_id`` is null or repeated.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = []
            for text in batch["text"].to_pylist():
                found = pattern_spans(text) if text else []
                added = model_spans(text, model, found) if text else []
                rows.append([{"kind": KINDS[s.kind], "start": s.start, "end": s.end, "by_pattern": by}
                             for s, by in sorted([(s, True) for s in found] + [(s, False) for s in added])])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, spans)], ["doc_id", "spans"])

    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_pattern", pa.bool_())]))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), _suspect("text").alias("text")).mapInArrow(
        find, "doc_id long, spans array<struct<kind: string, start: long, end: long, by_pattern: boolean>>")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in all ``documents``: counts and a digest of what the patterns find, and all spans."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = personal_spans(docs, train(docs))
    certain = F.filter("spans", lambda s: s["by_pattern"])
    counts = [F.size(F.filter(certain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(certain), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
