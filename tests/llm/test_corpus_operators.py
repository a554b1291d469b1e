"""The corpus operators against brute-force versions, on small invented texts with odd rows."""

import hashlib
import itertools
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models

from driftwatch.llm import licenses, near_duplicates, neighbours, packing, pieces, quality, repeats, spread, token_files
from driftwatch.llm.tokens import WordEncoder, tokenizer_file

SCHEMA = "doc_id long, text string, source string, doc string, rest int"
BPE, PIECES = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")


def texts():
    """Made-up prose, copies with small edits, a shared passage, and odd texts."""
    rnd = random.Random(5)
    word = lambda: "".join(rnd.choice(["ka", "lo", "mi", "té", "ru", "sen"]) for _ in range(rnd.randint(1, 4)))
    prose = lambda n: " ".join(word() for _ in range(n)) + "."
    passage = prose(30)
    out = [prose(rnd.randint(1, 150)) for _ in range(25)]
    for i in range(0, 20, 4):
        words = out[i].split()
        words[len(words) // 2] = "changed"
        out += [" ".join(words), out[i], out[i + 1] + "\n" + passage + "\n" + prose(20)]
    return [*out, None, "", " \n\t ", "x", "a  b\x1c! don't,x 漢 字▁ 😀", "aaaa" * 40, "aaaa" * 50, "word " * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 9}", "other", None) for i, t in enumerate(texts())]
    return spark.createDataFrame([*rows, rows[3], (None, "no id here, " * 9, None, None, 1)], SCHEMA).repartition(3)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_license_phrases_and_notices(spark):
    rows = [(1, "Under CC-BY 4.0; cc by, all RIGHTS reserved"), (2, "the GNU General Public License"), (3, None),
            (4, "general licence public"), (5, "Released under the MIT License."), (6, "rights reserved all rights"), (7, "")]
    got = {r["doc"]["doc_id"]: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    places = {i: sorted((p["label"], p["start"]) for p in r["places"]) for i, r in got.items()}
    assert places == {1: [("cc-by", 1), ("cc-by", 5), ("reserved", 7)], 2: [("gpl", 2)], 3: [], 4: [], 5: [("mit", 3)], 6: [], 7: []}
    assert got[5]["places"][0]["score"] == 1.0 and got[3]["n_words"] == 0
    assert licenses.scan_licenses(empty(spark)).count() == 0


def test_quality_counts_match_a_plain_version(spark, docs):
    for r in quality.judge_lines(docs).collect():
        text = r["doc"]["text"] or ""
        words = [w.decode() for w in text.encode().split()]
        grams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        covered = {i + k for i, g in enumerate(grams) if grams.count(g) > 1 for k in range(5)} if len(set(grams)) > 1 else (
            set(range(len(words))) if len(grams) > 1 else set())
        lines = [x for x in text.split("\n") if x.encode().split()]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered))
        assert r["n_dup_lines"] == len(lines) - len(set(lines))
    assert quality.judge_lines(empty(spark)).count() == 0


def test_quality_rejects_what_loses_its_lines(spark):
    prose = "These ten made up words make one line of plain prose."
    rows = [(1, prose), (2, "Home | News | Sport | Shop | Help | About us and more words\n" + prose[:20]), (3, prose + "\nWe use cookies.")]
    got = {r["doc"]["doc_id"]: r for r in quality.judge_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i]["kept"] for i in (1, 2, 3)] == [True, False, True]
    assert got[3]["clean_text"] == prose


def test_quality_keeps_prose_that_mentions_boilerplate(spark):
    news = "The company said on Monday that its privacy policy would change next year, after users had complained about it for months."
    banner = "We use cookies. Accept all cookies or read our cookie policy."
    rows = spark.createDataFrame([(1, news), (2, f"{news}\n{banner}"), (3, f"{banner} " * 40)], "doc_id long, text string")
    got = {r["doc"]["doc_id"]: (r["kept"], r["n_lines_removed"]) for r in quality.judge_lines(rows).collect()}
    assert got == {1: (True, 0), 2: (False, 1), 3: (False, 1)}


def test_quality_keeps_prose_with_a_few_separators(spark):
    # Made-up prose: a long line with three separators, and Catalan spelling with a dot inside words.
    long = " ".join(f"word{i} and" for i in range(60)) + " | one » two • three."
    catalan = "La col·lecció il·lustra un treball excel·lent que la gent del poble coneix bé."
    menu = "Inici · Notícies · Esports · Botiga · Ajuda i contacte per a tots els lectors"
    rows = spark.createDataFrame([(1, long), (2, catalan), (3, menu)], "doc_id long, text string")
    got = {r["doc"]["doc_id"]: (r["kept"], r["n_lines_removed"]) for r in quality.judge_lines(rows).collect()}
    assert got == {1: (True, 0), 2: (True, 0), 3: (False, 1)}


def test_lines_on_many_sites_go(spark):
    own = "line number {} of a page, longer than what all pages share between them"
    rows = [(i, f"shared banner\n{own.format(i)}", f"s{i}", None, None) for i in range(8)]
    rows += [(20 + i, f"rare banner\n{own.format(20 + i)}", f"s{i}", None, None) for i in range(7)]
    rows += [(40, "shared banner", "s1", None, None), (41, None, None, None, None), (42, "", "s2", None, None)]
    got = {r["doc"]["doc_id"]: r for r in spread.drop_widespread_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(got[i]["clean_text"] == own.format(i) for i in range(8))
    assert all(got[i]["n_removed"] == 0 for i in (*range(20, 27), 41, 42))
    assert got[40]["clean_text"] == "" and got[40]["n_removed"] == 1  # nothing but what all sites show
    assert got[41]["clean_text"] is None and got[42]["clean_text"] == ""
    assert spread.drop_widespread_lines(empty(spark)).count() == 0


def test_short_pages_lose_shared_lines_but_copies_stay_whole(spark):
    # Made-up pages: a frame around a few words of their own, and an article that ten sites hold with one edit each.
    frame = "a banner that is much longer than the page itself, as on every site"
    article = [f"line {k} of an article that many sites have taken over" for k in range(12)]
    rows = [(i, f"{frame}\nown words {i}", f"s{i}", None, None) for i in range(10)]
    rows += [(20 + i, "\n".join([*article[:i], f"edited {i}", *article[i + 1:]]), f"s{i}", None, None) for i in range(10)]
    rows += [(40 + i, f"{frame}\nthe same words twice", f"s{i}", None, None) for i in range(2)]
    got = {r["doc"]["doc_id"]: r for r in spread.drop_widespread_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [got[i]["clean_text"] for i in range(10)] == [f"own words {i}" for i in range(10)]
    assert all(got[i]["clean_text"] == got[i]["doc"]["text"] and got[i]["n_removed"] == 0 for i in (*range(20, 30), 40, 41))


def test_near_duplicates_match_all_pairs(spark, docs):
    sets, group = {}, {}
    for r in docs.where("doc_id is not null").collect():
        words = (r["text"] or "").encode().lower().split()
        sets[r["doc_id"]] = {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
        group[r["doc_id"]] = r["doc_id"]
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {k: low if v == high else v for k, v in group.items()}
    got = near_duplicates.near_duplicate_groups(docs, words=4).collect()
    assert len(got) == docs.count()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got if r["doc_id"] is not None} == {
        d: (len(s), group[d]) for d, s in sets.items()}
    assert near_duplicates.near_duplicate_groups(empty(spark)).count() == 0


def test_near_duplicates_link_texts_that_share_their_distance_from_a_hub(spark):
    # Made-up words: copies of one text with one edit each, and pairs with the same five edits and one more.
    base = [f"w{i}" for i in range(120)]
    edit = lambda words, places, tag: [f"{tag}{i}" if i in places else w for i, w in enumerate(words)]
    rows = [(i, " ".join(edit(base, {5 * i}, "copy"))) for i in range(20)]
    for k in range(6):
        far = edit(base, {10 + k, 30 + k, 50 + k, 70 + k, 90 + k, 110 + k}, f"far{k}-")
        rows += [(100 + 2 * k, " ".join(far)), (101 + 2 * k, " ".join(edit(far, {20}, "more")))]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), words=4).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {d: 0 if d < 100 else d - d % 2 for d, _ in rows}


def test_repeated_passages_match_all_strings(spark, docs):
    seen, expected = set(), {}
    for r in sorted({(r["doc_id"], r["text"] or "") for r in docs.where("doc_id is not null").collect()}):
        raw = r[1].encode()
        strings = [raw[i : i + 50] for i in range(len(raw) - 49)]
        gone = {i + k for i, x in enumerate(strings) if x in seen for k in range(50)}
        seen.update(strings)
        kept = bytes(b for i, b in enumerate(raw) if i not in gone)
        expected[r[0]] = (len(raw), len(gone), sum(i - 1 not in gone for i in gone), hashlib.sha256(kept).hexdigest())
    got = repeats.drop_repeats(docs).collect()
    assert len(got) == docs.count()
    assert {r["rest"]["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], hashlib.sha256(r["kept"]).hexdigest())
            for r in got if r["rest"]["doc_id"] is not None} == expected
    assert repeats.drop_repeats(empty(spark)).count() == 0


def encoded(docs):
    known = Tokenizer.from_file(BPE)
    return [(r["doc_id"], np.array([*known.encode(r["text"] or "", add_special_tokens=False).ids, 2], "<u4")) for r in docs.collect()]


def test_rest_of_a_cut_text_reads_well():
    text = "раз, другойбелка 漢字と🦊 end"
    raw = text.encode()

    def rest(start, end):
        gone = np.zeros(len(raw), bool)
        gone[start:end] = True
        return repeats.readable_rest(raw, gone)

    assert rest(0, 0) == text and rest(0, len(raw)) == ""
    for start, end in itertools.combinations(range(len(raw) + 1), 2):
        left, right = raw[:start].decode(errors="ignore"), raw[end:].decode(errors="ignore")
        got = rest(start, end)
        assert got.startswith(left) and got.endswith(right) and "\ufffd" not in got
    word = len("раз, другой".encode())
    assert rest(len("раз,".encode()), word) == "раз, белка 漢字と🦊 end"


def test_added_tokens_in_a_text_are_encoded_as_the_tokenizer_does():
    # Made-up texts that hold the end marker, whole, doubled, broken, and split between two texts.
    mark = "<|endoftext|>"
    texts = [f"a {mark} b", f"word{mark}word", f"{mark}{mark}  {mark}\n", "a <|endof text|>", "x <|endof", "text|> y", None, mark, f"é{mark}, z"]
    ids, offsets = WordEncoder(BPE).encode(pa.array(texts))
    plain = Tokenizer.from_file(BPE)
    assert [ids[a:b].tolist() for a, b in itertools.pairwise(offsets)] == [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert 50256 in ids[: offsets[1]]


def test_token_files_take_any_form_of_path(spark, docs, scratch):
    few = docs.where("doc_id < 5")
    expected = sorted(r["ids_crc32"] for r in token_files.read_checksums(token_files.write_token_files(few, scratch, BPE, size=64)).collect())
    for folder in (f"file:{scratch}/a", f"file://{scratch}/b"):
        index = token_files.write_token_files(few, folder, BPE, size=64)
        assert sorted(r["ids_crc32"] for r in token_files.read_checksums(index).collect()) == expected


def test_token_files_give_back_the_ids(spark, docs, scratch):
    docs = docs.where("doc_id is not null")
    index = token_files.write_token_files(docs, scratch, BPE, size=64)
    got = sorted((r["start"], r["doc"], r["n_tokens"], r["ids_crc32"]) for r in token_files.read_checksums(index).collect())
    at, expected = 0, []
    for doc, ids in sorted(encoded(docs), key=lambda x: x[0]):
        expected.append((at, doc, len(ids), zlib.crc32(ids)))
        at += len(ids)
    assert got == expected
    file = pa.ipc.open_file(os.path.join(scratch, os.listdir(scratch)[0]))
    assert file.schema.field("ids").type.list_size == 64


def test_packing_places_every_token_once(spark, docs):
    room = packing.Capacities(tokens=256, pieces=12, attention=40_000, weights=(1.0, 0.2, 0.2), by="dot")
    got = packing.pack_documents(docs.where("doc_id <> 3"), BPE, room=packing.Capacities(tokens=256)).collect()
    ids = dict(encoded(docs.where("doc_id <> 3")))
    sequences = {}
    for r in got:
        assert zlib.crc32(ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]) == r["ids_crc32"]
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert sum(r["length"] for r in got) == sum(map(len, ids.values()))
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 256
    bins = packing.plan_bins({200: 3, 100: 9, 10: 100}, room)
    assert sum(b.count * len(b.lengths) for b in bins) == 112
    assert all(sum(b.lengths) <= 256 and len(b.lengths) <= 12 and sum(n * n for n in b.lengths) <= 40_000 for b in bins)


def test_piece_counts_match_the_unigram_tokenizer(spark, docs):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    odd = lambda i: model.is_control(i) or model.is_unknown(i)
    vocabulary = [(f"\x01{i}" if odd(i) else model.id_to_piece(i).replace("▁", " "), model.get_score(i)) for i in range(model.get_piece_size())]
    unigram = Tokenizer(models.Unigram(vocabulary, 0, True))
    expected = sorted((r["doc_id"] or -1, len(unigram.encode(" " + r["text"]).ids) if r["text"] else 0) for r in docs.collect())
    assert sorted((r["doc_id"] or -1, r["n_pieces"]) for r in pieces.count_pieces(docs, PIECES).collect()) == expected


def test_sampled_pieces_decode_and_repeat(spark, docs):
    first = {(r["doc_id"], tuple(r["ids"])) for r in pieces.sample_pieces(docs, PIECES).where("lossless").collect()}
    assert len(first) == docs.distinct().count()
    assert first == {(r["doc_id"], tuple(r["ids"])) for r in pieces.sample_pieces(docs.repartition(5), PIECES).collect()}
    assert first != {(r["doc_id"], tuple(r["ids"])) for r in pieces.sample_pieces(docs, PIECES, seed=1).collect()}


def test_neighbours_reach_the_true_ones(spark):
    points = np.random.default_rng(3).normal(size=(3000, 8)).round(3)
    points[100:400] = points[7]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(5000, None), (5001, [0.0] * 8), (5002, [float("nan")] + [1.0] * 7), (7, points[7].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, v array<double>")
    got = neighbours.nearest_neighbours(table, table.where("vec_id % 100 = 0"), "vec_id", "v", block=100).collect()
    found = 0
    for q in range(0, 3000, 100):
        distance = np.sqrt(((points - points[q]) ** 2).sum(1))
        distance[q] = np.inf
        true = np.lexsort((np.arange(3000), distance))[:10]
        mine = [r["vec_id"] for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == q]
        found += len(set(mine) & set(true.tolist()))
        assert len(mine) == 10
    assert found >= 0.9 * 300
