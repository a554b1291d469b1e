"""Repair of conversations against a search through all edits. All turns here are made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest

from driftwatch.llm.conversations import EditSearch, Turn, fault_of, repair_summary, repair_turns

SOUND = re.compile("(s?(ua)+)?")


def all_repairs(turns):
    """Every choice of edits with up to two inserted turns at each place, as (cost, initials, repaired turns)."""
    gaps = [[], [("I", "u")], [("I", "a")], [("I", "u"), ("I", "a")], [("I", "a"), ("I", "u")]]
    for edits in itertools.product("DKua", repeat=len(turns)):
        if any(e != "D" and t.fault in ("blank", "duplicate") for e, t in zip(edits, turns)):
            continue
        for inserted in itertools.product(gaps, repeat=len(turns) + 1):
            cost = 2 * sum(map(len, inserted))
            audit, roles, lines = "", "", []
            for k, before in enumerate(inserted):
                for edit, role in before:
                    audit, roles = audit + edit, roles + role
                    lines.append({"u": "user:", "a": "assistant:"}[role])
                if k == len(turns):
                    break
                edit, turn = edits[k], turns[k]
                audit += "R" if edit in "ua" else edit
                if edit == "D":
                    cost += 3
                    continue
                role = turn.role if edit == "K" else {"u": "user", "a": "assistant"}[edit]
                roles += role[:1] or "?"
                cost += 2 * (edit != "K") + (turn.fault == "truncated")
                lines.append(f"{role}:{turn.text}")
            if SOUND.fullmatch(roles):
                yield cost, audit, lines


def searched(turns):
    search, edits = EditSearch(), []
    for turn in turns:
        edits += search.add(turn)
    cost, rest = search.end()
    edits += rest
    lines = [f"{e.role}:{e.turn.text if e.turn else ''}" for e in edits if e.kind != "Delete"]
    return cost, "".join(e.kind[0] for e in edits), lines


def test_cheapest_edits_match_a_search_through_all():
    rnd = random.Random(3)
    faults = [None, None, "truncated", "blank", "duplicate"]
    for _ in range(120):
        turns = [Turn(i, rnd.choice(["user", "assistant", "system", " ", ""]), f"t{i}", rnd.choice(faults)) for i in range(rnd.randint(0, 3))]
        assert searched(turns) == min(all_repairs(turns)), turns


def test_edits_leave_memory_once_no_later_turn_can_change_them():
    search, given = EditSearch(), 0
    for i in range(3000):
        given += len(list(search.add(Turn(i, "user" if i % 2 else "assistant", "x.", None))))
        assert i + 1 - given < 6
    roleless = [Turn(i, " ", "x", "truncated" if i % 3 else None) for i in range(400)]
    cost, audit, _ = searched(roleless)
    assert len(audit) == 400 and cost > 800


def test_first_fault_of_a_turn():
    assert [fault_of(t, s) for t, s in [("", True), (" \x0b\n", False), ("a", True), ("a. \n", False), ("a.\xa0", False), ("a", False)]] == [
        "blank", "blank", "duplicate", None, "truncated", "truncated"]


@pytest.fixture(scope="module")
def turns(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 3, "assistant", "Hi"), (1, 3, "assistant", "Hi"),
            (1, None, "user", "Early."), (2, 5, "assistant", "So."), (3, None, None, None), (None, 1, "user", "No id."),
            (4, 2, "user", "q?"), (4, 4, "assistant", "Yes. " * 5000)]
    return spark.createDataFrame([r + ("extra", 7) for r in rows], "conv_id long, turn int, role string, text string, copy string, place int").repartition(3)


def test_summary_of_small_conversations(turns):
    ids = turns.select("conv_id").union(turns.sparkSession.createDataFrame([(9,)], "conv_id long"))
    got = {r["conv_id"]: r for r in repair_summary(turns, ids).collect()}
    sha = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert set(got) == {1, 2, 3, 4, 9, None}
    # "Early." comes first, as it has no turn number; the system turn after it becomes the answer.
    assert tuple(got[1])[1:] == (1, 0, 1, 1, 2, 6, "KRKKD", sha("user:Early.", "assistant:Be brief.", "user:Hello?", "assistant:Hi"))
    assert tuple(got[2])[1:] == (0, 0, 0, 0, 0, 2, "IK", sha("user:", "assistant:So."))
    assert tuple(got[3])[1:] == (0, 1, 0, 0, 0, 3, "D", sha(""))
    assert tuple(got[4])[1:] == (1, 0, 0, 0, 0, 0, "KK", sha("user:q?", "assistant:" + "Yes. " * 5000))
    assert tuple(got[9])[1:] == (0, 0, 0, 0, 0, 0, "", sha(""))
    assert got[None]["audit"] == "KI"
    assert repair_summary(turns.limit(0)).count() == 0 and repair_turns(turns.limit(0)).count() == 0


def test_table_of_edits_gives_the_digests(turns):
    edits = repair_turns(turns).collect()
    for row in repair_summary(turns).collect():
        own = sorted((e for e in edits if e["conv_id"] == row["conv_id"]), key=lambda e: e["place"])
        assert [e["place"] for e in own] == list(range(len(own)))
        assert "".join(e["edit"][0] for e in own) == row["audit"]
        text = "\n".join(f"{e['role']}:{e['text']}" for e in own if e["edit"] != "Delete")
        assert hashlib.sha256(text.encode()).hexdigest() == row["repaired_sha256"]
