"""Personal data in small texts. All names, addresses and numbers here are made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pytest

from driftwatch.llm.personal import KINDS, NONE, beliefs, luhn, pattern_spans, personal_data_report, personal_spans, token_graph, train

PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def plain_spans(text):
    """The patterns as they are written down, one after the other."""
    out = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            doubled = [int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))]
            if (kind == 0 or (kind == 1 and all(int(p) <= 255 for p in m[0].split(".")))
                    or (kind == 2 and 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0) or (kind == 3 and 9 <= len(digits) <= 15)):
                out.append((m.start(), kind, m.end()))
    return sorted(out)


def test_patterns_match_their_plain_form():
    rnd = random.Random(2)
    parts = ["a", "b.c", "@", ".", "-", "_", "+", " ", "1", "25", "255", "256", "007", "(", ")", "é", "+1 (555) 010-2345", "4111 1111 1111 1111",
             "4111-1111-1111-1112", "10.0.0.1", "x@y.z", "\n", "٣", "+49"]
    for _ in range(20000):
        text = "".join(rnd.choice(parts) for _ in range(rnd.randint(0, 12)))
        assert [tuple(s) for s in pattern_spans(text)] == plain_spans(text), text


def test_long_runs_take_no_quadratic_time():
    for text in ("a" * 2_000_000, "1" * 2_000_000, "+" * 500_000, "1." * 500_000 + "x", "a@" * 500_000, "(" * 1_000_000):
        assert all(s.kind == 1 for s in pattern_spans(text)[:5])


@pytest.fixture(scope="module")
def model(spark, data_root):
    return train(spark.read.parquet(f"{data_root}/sf0.01/documents.parquet"))


def test_labels_of_unseen_documents_without_the_patterns(spark, data_root, model):
    """Held-out accuracy: tokens of other documents, with nothing known about them but their traits and links."""
    right = total = found = personal = 0
    for row in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").union(
            spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").where("doc_id % 20 = 7")).collect():
        graph = token_graph(row["text"] or "", pattern_spans(row["text"] or ""))
        if graph.spans:
            guess = beliefs(model, graph, known=False).argmax(1)
            truth = np.array(graph.labels)
            right, total = right + (guess == truth).sum(), total + len(truth)
            found, personal = found + ((guess == truth) & (truth != NONE)).sum(), personal + (truth != NONE).sum()
    assert personal > 20 and right / total > 0.95 and found / personal > 0.95


def test_what_the_model_adds(spark, model):
    rows = [(1, "Call +1 (555) 010-2345 now. Later again (555) 010-2345, or 4111111111111111 4111111111111111."),
            (2, "In 2024 we sold 1,200 units at 3.50 each; version 2.0.1 of 12 May, room 555."), (3, None), (4, ""), (5, "no digits"),
            (6, "ann.lee@mail.example.com wrote"), (None, "x@y.z"), (6, "10.0.0.1")]
    docs = spark.createDataFrame([r + ("other",) for r in rows], "doc_id long, text string, spans string").repartition(2)
    got = sorted(((r["doc_id"] or 0), [(s["kind"], s["start"], s["end"], s["by_pattern"]) for s in r["spans"]]) for r in personal_spans(docs, model).collect())
    text = rows[0][1]
    again, cards = text.index("(555) 010-2345,"), text.index("4111")
    assert got == [(0, [("email", 0, 5, True)]),
                   (1, [("phone", 5, 22, True), ("phone", again, again + 14, False), ("card", cards, cards + 16, False), ("card", cards + 17, cards + 33, False)]),
                   (2, []), (3, []), (4, []), (5, []), (6, [("email", 0, 24, True)]), (6, [("ip", 0, 8, True)])]
    assert personal_spans(docs.limit(0), train(docs.limit(0))).count() == 0


def test_report(spark, data_root):
    folder = f"{data_root}/sf0.001"
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = personal_data_report(spark, folder).collect()
    assert {r["doc_id"] for r in rows} == set(texts)
    for r in rows:
        spans = plain_spans(texts[r["doc_id"]])
        listed = [f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans]
        assert [r[f"n_{k}"] for k in KINDS] == [sum(kind == i for _, kind, _ in spans) for i in range(4)]
        assert r["base_sha256"] == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(r["spans"].split(",")) | {""}


def test_check_digit():
    assert luhn("4111111111111111") and not luhn("4111111111111112")
