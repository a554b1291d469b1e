"""Alignment of two tokenizers against a plain version that encodes whole texts."""

import hashlib
import itertools
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from driftwatch.llm.alignment import Tokens, Vocabulary, alignment_summary, token_groups
from driftwatch.llm.tokens import tokenizer_file

BYTE_LEVEL, PIECES = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")


def plain_alignment(texts):
    """Per text: groups as lists of ids, and all links, from the bytes of every token."""
    a, b = Tokenizer.from_file(BYTE_LEVEL), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    a.encode_special_tokens = True
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(x): x for x in shown} | {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in shown)}
    for text in texts:
        if not text:
            yield [], []
            continue
        ids = [a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)]
        raw = [[bytes(letters[c] for c in a.id_to_token(i)) for i in ids[0]],
               [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]]]
        if any(b"".join(r) != (" " + text).encode() for r in raw):
            yield [], []
            continue
        ends = [list(itertools.accumulate(map(len, r))) for r in raw]
        both = sorted(set(ends[0]) & set(ends[1]))
        groups = [[[i for i, e in zip(ids[k], ends[k]) if low < e <= high] for k in (0, 1)] for low, high in zip([0, *both], both)]
        links = []
        start, j = 0, 0
        for i, end in zip(ids[0], ends[0]):
            while j and ends[1][j - 1] > start:
                j -= 1
            while j < len(ids[1]) and (ends[1][j - 1] if j else 0) < end:
                if ends[1][j] > start:
                    links.append((i, ids[1][j]))
                j += 1
            start = end
        yield groups, links


def odd_texts():
    """Made-up texts: white space of all kinds, characters that fall apart into bytes, special tokens as text."""
    rnd = random.Random(11)
    parts = ["word", " ", "  ", "\n", "\t", "é", "ж", "漢字", "😀", " ", "　", " ", "don't", "1234", "...", "\r\n", "<|endoftext|>", "<s>",
             "<0x0A>", "\x00", "the", " the", "’", "́", "\x85", "À", " à ", "ﬁ"]
    made = ["".join(rnd.choice(parts) for _ in range(rnd.randint(1, 25))) for _ in range(150)]
    return [*made, None, "", " ", "  ", "x ", "a▁b", "the the the", "ж" * 500, "one two " * 700, "y" * 9000]


def check(rows, texts):
    plain = list(plain_alignment(texts))
    documents = Counter(link for _, links in plain for link in set(links))
    best = Counter()
    for (a, _), n in documents.items():
        best[a] = max(best[a], n)
    for text, (groups, links), row in zip(texts, plain, rows, strict=True):
        spelled = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        expected = (sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links),
                    sum(documents[x] == best[x[0]] for x in links), sum(documents[x] for x in links),
                    hashlib.sha256(spelled.encode()).hexdigest() if groups else "")
        assert tuple(row)[1:] == expected, text


def test_summary_matches_whole_texts(spark):
    texts = odd_texts()
    rows = [(i, t, "x", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, link string, block int").repartition(3)
    check(alignment_summary(docs, BYTE_LEVEL, PIECES).orderBy("doc_id").collect(), texts)


def test_summary_of_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    texts = [r["text"] for r in docs.orderBy("doc_id").collect()]
    check(alignment_summary(docs, BYTE_LEVEL, PIECES).orderBy("doc_id").collect(), texts)


def test_groups_as_a_table(spark):
    texts = [t for t in odd_texts() if not t or len(t) < 200]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {}
    for r in token_groups(docs, BYTE_LEVEL, PIECES).orderBy("doc_id", "place").collect():
        found.setdefault(r["doc_id"], []).append([list(r["a"]), list(r["b"])])
    for i, (groups, _) in enumerate(plain_alignment(texts)):
        assert found.get(i, []) == groups
    nothing = docs.limit(0)
    assert token_groups(nothing, BYTE_LEVEL, PIECES).count() == 0 and alignment_summary(nothing, BYTE_LEVEL, PIECES).count() == 0


def test_rows_without_or_with_the_same_id_stay_apart(spark):
    docs = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, "one")], "doc_id long, text string")
    rows = alignment_summary(docs, BYTE_LEVEL, PIECES).collect()
    assert sorted((r["doc_id"] or 0, r["n_links"], r["count_sum"]) for r in rows) == [(0, 1, 3), (1, 2, 5), (1, 2, 5)]


def test_token_ends_need_no_spans():
    vocabulary = Vocabulary([b" ", b"\xc3", b"\xa9", b"ab"])
    data, starts = np.frombuffer(" é ab ab".encode(), np.uint8), np.array([0, 3, 6, 9])
    found = Tokens([[0, 1, 2], [0, 3], [0, 1, 2]], vocabulary, data, starts)
    assert found.ends.tolist() == [1, 2, 3, 4, 6, 7, 8, 9] and found.wrong.tolist() == [False, False, True]
