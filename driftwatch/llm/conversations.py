"""Repairs the turn structure of conversations with the fewest, cheapest edits.

A sound conversation is an optional system turn and then pairs of a user and an assistant turn. It
has no blank turn and no turn that repeats an earlier one. Each turn is kept, given another role or
deleted, and empty turns are inserted where one is missing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SPACES = " \t\n\v\f\r"
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1  # costs; keeping a turn is free

# What the repaired turns so far end in. A conversation may end empty or closed.
EMPTY, SYSTEM, OPEN, CLOSED = range(4)
_AFTER_KEEP = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): OPEN, (SYSTEM, "u"): OPEN, (CLOSED, "u"): OPEN, (OPEN, "a"): CLOSED}
_AFTER_NEW = {EMPTY: (OPEN, "user"), SYSTEM: (OPEN, "user"), CLOSED: (OPEN, "user"), OPEN: (CLOSED, "assistant")}


class Turn(NamedTuple):
    """A turn as it was found; ``fault`` is blank, duplicate, truncated or None."""

    turn: int | None
    role: str
    text: str
    fault: str | None


def fault_of(text: str, seen: bool) -> str | None:
    """The first fault of a turn: blank, duplicate (``seen`` earlier) or truncated (no end mark)."""
    said = text.rstrip(SPACES)
    if not said:
        return "blank"
    return "duplicate" if seen else None if said[-1] in ".!?" else "truncated"


class Edit:
    """An edit of a path through the turns: a node of the tree that leads back to the path's start."""

    __slots__ = ("back", "kind", "role", "turn", "depth", "next", "ends")

    def __init__(self, back: Edit | None, kind: str, role: str, turn: Turn | None):
        self.back, self.kind, self.role, self.turn = back, kind, role, turn
        self.depth = back.depth + 1 if back else 0
        self.next: list[Edit] = []  # edits that follow this one; with ``ends`` they are its reference count
        self.ends = 0
        if back:
            back.next.append(self)


def _first_in_order(x: Edit, y: Edit) -> bool:
    """Whether the edits up to ``x`` spell a smaller text than those up to ``y``, by their initials.

    Only what the two paths don't share is read. Of two paths of equal cost over the same turns,
    neither spells a beginning of the other: it could only differ by inserted turns, which cost.
    """
    spelled: tuple[list[str], list[str]] = ([], [])
    while x is not y:
        if x.depth >= y.depth:
            x_next = x.back
            spelled[0].append(x.kind[0])
        else:
            x_next = x
        if y.depth >= x.depth:
            spelled[1].append(y.kind[0])
            y = y.back
        x = x_next
    return spelled[0][::-1] < spelled[1][::-1]


class EditSearch:
    """Viterbi search for the cheapest edits of one conversation, which it gives out as soon as they are settled.

    For each state one path survives: the cheapest, and of equally cheap ones that whose initials come
    first. Once all survivors share an edit, no later turn can change it, so it leaves memory. A
    survivor that can't win any more is dropped, or it would hold up all edits since the start.
    """

    def __init__(self):
        self._root = Edit(None, "", "", None)
        self._root.ends = 1
        self._best: dict[int, tuple[int, Edit]] = {}
        self._enter({EMPTY: (0, self._root)})

    def _enter(self, found: dict[int, tuple[int, Edit]]) -> None:
        """Take over the paths found for each state, with turns inserted where that is cheaper."""
        changed = True
        while changed:
            changed = False
            for state in list(found):
                (cost, edit), (to, role) = found[state], _AFTER_NEW[state]
                changed |= self._offer(found, to, cost + INSERT, edit, "Insert", role, None)
        if CLOSED in found:
            least = found[CLOSED][0]
            # All that can follow a system turn can follow a closed pair; all that can follow nothing can
            # too, but for one system turn, which is deleted then.
            for state, more in ((SYSTEM, 0), (EMPTY, DELETE)):
                if state in found and found[state][0] > least + more:
                    self._release(found.pop(state)[1])
        for _, edit in self._best.values():
            self._release(edit)
        self._best = found

    def _offer(self, found: dict, state: int, cost: int, back: Edit, kind: str, role: str, turn: Turn | None) -> bool:
        """Put a path that reaches ``state`` in place of the one found so far, if it is better."""
        if state in found and found[state][0] < cost:
            return False
        edit = Edit(back, kind, role, turn)
        edit.ends = 1
        if state in found and found[state][0] == cost and not _first_in_order(edit, found[state][1]):
            self._release(edit)
            return False
        old = found.get(state)
        found[state] = cost, edit
        if old:
            self._release(old[1])
        return True

    def _release(self, edit: Edit) -> None:
        """Give up a path: forget its last edit, and those before it that led to nothing else."""
        edit.ends -= 1
        while edit.back and not edit.next and not edit.ends:
            back = edit.back
            back.next.remove(edit)
            edit.back = None
            edit = back

    def add(self, turn: Turn) -> Iterator[Edit]:
        """Go on with the next turn; gives the edits that it settles."""
        found: dict[int, tuple[int, Edit]] = {}
        late = TRUNCATED if turn.fault == "truncated" else 0
        for state, (cost, edit) in self._best.items():
            self._offer(found, state, cost + DELETE, edit, "Delete", turn.role, turn)
            if turn.fault in ("blank", "duplicate"):
                continue
            kept = _AFTER_KEEP.get((state, turn.role[:1]))
            if kept is not None:
                self._offer(found, kept, cost + late, edit, "Keep", turn.role, turn)
            to, role = _AFTER_NEW[state]
            self._offer(found, to, cost + REROLE + late, edit, "Rerole", role, turn)
        self._enter(found)
        yield from self._settled()

    def _settled(self) -> Iterator[Edit]:
        while len(self._root.next) == 1 and not self._root.ends:
            self._root = self._root.next[0]
            self._root.back = None
            yield self._root

    def end(self) -> tuple[int, list[Edit]]:
        """The cost of all edits, and those that were still open."""
        cost, edit = self._best.get(EMPTY, (None, None))
        if CLOSED in self._best:
            other = self._best[CLOSED]
            if cost is None or other[0] < cost or (other[0] == cost and _first_in_order(other[1], edit)):
                cost, edit = other
        rest = []
        while edit is not self._root:
            rest.append(edit)
            edit = edit.back
        return cost, rest[::-1]


def _in_order(turns: DataFrame) -> DataFrame:
    """Turns with ``seen`` (an earlier turn has the same role and text), each conversation in one piece and in order."""
    part = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")])
    # Conversations are already apart, so the window needs no exchange of its own; it sorts and can spill.
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    numbered = part.repartition("conv_id").withColumn("copy", F.row_number().over(earlier))
    return numbered.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text", "copy")


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Turn | None, list[Edit], int | None]]:
    """Per turn: its conversation and the edits it settles. After each conversation: the last edits and the cost."""
    search, current = None, None
    for batch in batches:
        for conv, turn, role, text, copy in zip(*(c.to_pylist() for c in batch.columns)):
            if search is None or conv != current:
                if search:
                    cost, rest = search.end()
                    yield current, None, rest, cost
                search, current = EditSearch(), conv
            found = Turn(turn, role, text, fault_of(text, copy > 1))
            yield conv, found, list(search.add(found)), None
    if search:
        cost, rest = search.end()
        yield current, None, rest, cost


def repair_turns(turns: DataFrame) -> DataFrame:
    """Repaired conversations as a table of edits, to keep, apply or look through.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are taken by
    ``turn`` (null first), ties by role and text; a null role or text counts as one space. Rows with a
    null ``conv_id`` are one conversation. Each row returned is an edit: its ``place`` in the conversation, ``edit``
    (Keep, Rerole, Delete or Insert), the ``role`` and ``text`` it leads to (of a deleted turn, those it had), and the
    ``turn``, former role and ``fault`` of the turn it changes (null for Insert). Rows other than Delete, by
    ``place``, are the repaired conversation. Costs: Rerole 2, Insert 2, Delete 3, and 1 more for a truncated turn that stays.
    Of equally cheap repairs, the one whose edits' initials come first is taken.

    A task reads a conversation turn by turn, however long. It holds the turns whose edits are open,
    usually a handful; only a long run of turns without a usable role stays open to its end.
    """
    schema = StructType.fromDDL(f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, place long, edit string, "
                                "role string, text string, turn long, role_before string, fault string")
    arrow = to_arrow_schema(schema)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, place, size = [], 0, 0
        for conv, turn, edits, cost in _conversations(batches):
            for edit in edits:
                was = edit.turn or Turn(None, None, "", None)
                rows.append((conv, place, edit.kind, edit.role, was.text, was.turn, was.role, was.fault))
                place, size = place + 1, size + len(was.text)
            place = place if turn else 0
            if len(rows) >= 10_000 or size > 4 << 20:
                yield _batch(rows, arrow)
                rows, size = [], 0
        if rows:
            yield _batch(rows, arrow)

    return _in_order(turns).mapInArrow(repair, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


class _Tally:
    """Counts and digests of one conversation, updated turn by turn."""

    def __init__(self, conv: object):
        self.conv = conv
        self.first = self.last = None
        self.turns = self.illegal = 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.initial: str | None = None
        self.audit = bytearray()
        self.repaired = hashlib.sha256()
        self.started = False

    def see(self, turn: Turn) -> None:
        if turn.turn is not None and turn.turn != self.last:
            self.first = turn.turn if self.first is None else self.first
            self.last = turn.turn
            self.turns += 1
        if turn.fault:
            self.faults[turn.fault] += 1
        initial = turn.role[:1]
        self.illegal += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
        self.initial = initial

    def settle(self, edits: list[Edit]) -> None:
        for edit in edits:
            self.audit += edit.kind[0].encode()
            if edit.kind != "Delete":
                text = edit.turn.text if edit.turn else ""
                self.repaired.update(f"{chr(10) if self.started else ''}{edit.role}:{text}".encode())
                self.started = True

    def row(self, cost: int) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        return self.conv, gaps, *self.faults.values(), self.illegal, cost, self.audit.decode(), self.repaired.hexdigest()


def repair_summary(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: what is wrong with it, what :func:`repair_turns` does, and a digest of the result.

    Columns: ``conv_id``; ``gaps`` (turn numbers missing between the first and the last); ``blank``, ``duplicate`` and
    ``truncated`` turns; ``illegal`` (neighbours whose roles can't follow each other); ``cost``; ``audit``, the edits'
    initials in order; ``repaired_sha256`` over the repaired ``role:text`` lines. ``conversations`` lists ids to report even if they have no turns
    left: zeros, an empty audit and the hash of an empty text.
    """
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = StructType.fromDDL(f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, "
                                f"{', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string")
    arrow = to_arrow_schema(schema)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, tally = [], None
        for conv, turn, edits, cost in _conversations(batches):
            tally = tally or _Tally(conv)
            if turn:
                tally.see(turn)
            tally.settle(edits)
            if not turn:
                rows.append(tally.row(cost))
                tally = None
                if len(rows) == 10_000:
                    yield _batch(rows, arrow)
                    rows = []
        if rows:
            yield _batch(rows, arrow)

    found = _in_order(turns).mapInArrow(summarise, schema)
    if conversations is None:
        return found
    ids = conversations.select(F.col("conv_id").alias("id")).distinct()
    rest = {**{c: F.lit(0) for c in counts}, "audit": F.lit(""), "repaired_sha256": F.lit(hashlib.sha256().hexdigest())}
    return ids.join(found, F.col("id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("id").alias("conv_id"), *[F.coalesce(c, v).alias(c) for c, v in rest.items()])
